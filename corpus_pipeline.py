"""From a raw corpus to training tokens: filter, deduplicate, mix and encode."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from betaline.llm import stages
from betaline.llm.inputs import read_corpus
from betaline.session import build_session, materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("source_mixing", stages.mix),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each stage to the documents, materializing its output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline under `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds the documents and labels tables"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
