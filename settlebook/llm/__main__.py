"""Entry point for `python -m settlebook.llm <query> --data-dir DIR [--output DIR]`."""

import sys

from settlebook.catalog import public_functions
from settlebook.cli import main, build_parser
from settlebook.llm import queries

if __name__ == "__main__":
    sys.exit(
        main(
            parser=build_parser(
                "settlebook.llm", queries.__doc__, public_functions(queries)
            )
        )
    )
