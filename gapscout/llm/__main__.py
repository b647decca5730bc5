"""Prepare a text corpus for training. Each command applies one operator to the tables in a folder."""

import sys

from gapscout.cli import main, get_public_functions
from gapscout.llm import queries

if __name__ == "__main__":
    functions = get_public_functions(queries)
    del functions[queries.toxicity_model.__name__]
    sys.exit(main(available=functions, about=__doc__))
