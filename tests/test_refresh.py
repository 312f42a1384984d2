"""Stored match scores after the catalogue changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relevo.plans import refresh
from relevo.plans.common import inputs

SCORES = ("brand_match", "description_match")


def rows_of(df):
    return sorted(map(tuple, df.select(*refresh.SCORE_COLUMNS).collect()))


def without(src, digit: int):
    kept = F.col("product_uid").isNull() | (F.col("product_uid") % 10 != digit)
    return src.with_catalogue(src.descriptions.where(kept), src.attributes.where(kept))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_scores_equal_scores_made_anew(spark, data_dir, tmp_folder, folder):
    src = inputs(spark, f"{data_dir}/{folder}")
    old, new = without(src, 0), without(src, 1)
    refresh.store_match_scores(old, tmp_folder)
    assert rows_of(refresh.read_match_scores(src, tmp_folder)) == rows_of(old.lexical_rows())
    changes = {r.id: r for r in refresh.refresh_match_scores(new, tmp_folder).collect()}
    assert rows_of(refresh.read_match_scores(src, tmp_folder)) == rows_of(new.lexical_rows())

    best = [F.max(name).alias(name) for name in SCORES]
    before, after = ({r.id: r for r in s.lexical_rows().groupBy("id").agg(*best).collect()} for s in (old, new))
    expected = {key for key in before if any(before[key][name] != after[key][name] for name in SCORES)}
    assert set(changes) == expected and expected
    for key, row in changes.items():
        assert all((row[f"old_{name}"], row[name]) == (before[key][name], after[key][name]) for name in SCORES)


def test_a_failed_refresh_can_be_repeated(spark, data_dir, tmp_folder, monkeypatch):
    src = inputs(spark, f"{data_dir}/sf0.001")
    old, new = without(src, 0), without(src, 1)
    refresh.store_match_scores(old, tmp_folder)

    def stopped(path, write):
        write(f"{path}/run=unfinished")
        raise OSError("made-up failure before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "publish", lambda spark, path, write: stopped(path, write))
        with pytest.raises(OSError):
            refresh.refresh_match_scores(new, tmp_folder)
    assert rows_of(refresh.read_match_scores(src, tmp_folder)) == rows_of(old.lexical_rows())
    assert refresh.refresh_match_scores(new, tmp_folder).count() > 0
    assert rows_of(refresh.read_match_scores(src, tmp_folder)) == rows_of(new.lexical_rows())
    assert refresh.refresh_match_scores(new, tmp_folder).count() == 0
