"""Command line for ``spark-submit``: file-to-file word counts.

    python -m lakeloom letters INPUT_GLOB OUTPUT_DIR
    python -m lakeloom unicode INPUT_GLOB OUTPUT_DIR
    python -m lakeloom raw INPUT_GLOB OUTPUT_DIR
    python -m lakeloom nonword INPUT_GLOB OUTPUT_DIR

The output folder is replaced. Under ``spark-submit`` the session takes its
master and settings from the submission.
"""

from __future__ import annotations

import argparse

from lakeloom.plans import wordcount
from lakeloom.session import build_session

JOBS = {
    "letters": wordcount.wordcount_letters_files,
    "unicode": wordcount.wordcount_unicode_files,
    "raw": wordcount.wordcount_raw_files,
    "nonword": wordcount.wordcount_nonword_sql_files,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="text file, folder or glob to read")
    parser.add_argument("output", help="folder to replace with the counts")
    args = parser.parse_args(argv)
    spark = build_session(f"wordcount-{args.job}")
    JOBS[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
