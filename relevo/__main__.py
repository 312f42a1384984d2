"""Runs the command-line jobs: python -m relevo <job> ..."""

import sys

from relevo.cli import main

sys.exit(main())
