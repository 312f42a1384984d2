"""Command-line entry point for the batch jobs.

With the package zipped for the executors (`zip -r relevo.zip relevo`):

    spark-submit --py-files relevo.zip relevo/cli.py ingest \
        --source train_pairs=/raw/train.csv --source test_pairs=/raw/test.csv ... --out /data/search
    spark-submit --py-files relevo.zip relevo/cli.py score --tables /data/search --out /data/out/predictions
    spark-submit --py-files relevo.zip relevo/cli.py tune --tables /data/search --out /data/out/holdout
    spark-submit --py-files relevo.zip relevo/cli.py features --tables /data/search --out /data/out/features

    spark-submit --py-files relevo.zip relevo/cli.py tune-and-score --tables /data/search --out /data/out/model

or `python -m relevo <job> ...` with the session settings in spark-defaults. Nothing is deleted: score,
tune and tune-and-score add a run to their output folder, the others need a new one.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from relevo.plans import enrichment, modeling
from relevo.session import apply_recommended_conf
from relevo.sources.ingest import ingest_inputs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="relevo", description="Search-relevance jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="read the source CSV files and write typed Parquet tables")
    ingest.add_argument("--source", action="append", required=True, metavar="TABLE=PATH",
                        help="a source file, e.g. train_pairs=/raw/train.csv (repeat per table)")
    ingest.add_argument("--out", required=True, help="folder for the typed tables")
    ingest.add_argument("--one-line-records", action="store_true", help="no quoted field holds a line break, so large files can be split")

    for name, text in (
        ("score", "train on labelled pairs and write a prediction for every unlabelled pair"),
        ("tune", "grid-search the forest, refit the best candidate and evaluate it on the hold-out"),
        ("tune-and-score", "grid-search the forest and publish the best model with its predictions for all unlabelled pairs"),
        ("features", "write the four word-match features of every enriched pair"),
    ):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--tables", required=True, help="folder holding the four input tables")
        replaced = "; later readers find this run's results" if name in ("score", "tune", "tune-and-score") else " (must not exist)"
        job.add_argument("--out", required=True, help=f"output folder{replaced}")
        if name in ("score", "tune"):
            job.add_argument("--save-model", metavar="DIR", help="new folder for the fitted models")
        if name == "score":
            job.add_argument("--model", metavar="DIR", help="score with the models saved there instead of training")
            job.add_argument("--vector-tasks", type=int, default=1, help="tasks that train word vectors; over 1 they are not repeatable")
            job.add_argument("--forest-tasks", type=int, default=8, help="tasks that train the forest")
        if name in ("score", "tune-and-score"):
            job.add_argument("--min-count", type=int, default=0, help="rarer words count as unknown")
        if name in ("tune", "tune-and-score"):
            job.add_argument("--parallelism", type=int, default=4, help="candidates fitted at the same time")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"relevo-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job == "ingest":
        sources = dict(item.split("=", 1) for item in args.source)
        report = [row.asDict() for row in ingest_inputs(spark, sources, args.out, not args.one_line_records).collect()]
        print(json.dumps(report))
    elif args.job == "score" and args.model:
        scored = modeling.score_with_models(spark, args.tables, args.model, args.out)
        print(json.dumps({"predictions": args.out, "scored_rows": scored.count()}))
    elif args.job == "score":
        run = modeling.score_pairs(spark, args.tables, output_dir=args.out, min_count=args.min_count,
                                   vector_tasks=args.vector_tasks, forest_tasks=args.forest_tasks)
        if args.save_model:
            modeling.save_models(run.embeddings, run.model, args.save_model)
        print(json.dumps({"predictions": run.predictions_path, "scored_rows": run.scored_rows}))
    elif args.job == "tune":
        tuned = modeling.evaluate_holdout(spark, args.tables, output_dir=args.out, parallelism=args.parallelism)
        if args.save_model:
            modeling.save_models(tuned.embeddings, tuned.model, args.save_model)
        print(json.dumps({"holdout": args.out, "rmse": tuned.rmse}))
    elif args.job == "tune-and-score":
        run = modeling.publish_tuned_model(spark, args.tables, args.out, args.min_count, args.parallelism)
        print(json.dumps({"published": run}))
    elif args.job == "features":
        enrichment.lexical_features(spark, args.tables).write.parquet(args.out)
        print(json.dumps({"features": args.out}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
