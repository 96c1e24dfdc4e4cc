"""Run a corpus job with ``python -m hoopledger.llm``."""

from hoopledger import cli
from hoopledger.llm import jobs

if __name__ == "__main__":
    cli.main(
        modules=[jobs],
        description="Preparation of text corpora for language-model training.",
    )
