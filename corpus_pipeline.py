"""Convert raw documents to SentencePiece IDs: filter, deduplicate, mask PII, mix and tokenize.

spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///data hdfs:///corpus
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sidelined.llm import jobs
from sidelined.runtime.folders import glob_paths, resolve_output_dir, replacing
from sidelined.session import build_session
from sidelined.sources.tables import get_table_path

STAGES = [
    ("quality", jobs.drop_low_quality),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("personal_data", jobs.mask_documents),
    ("mix", jobs.mix_documents),
    ("pieces", jobs.encode_documents),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet table named after it, which the next stage reads. With ``resume``, stages that an
    interrupted run already completed in ``output_dir`` are skipped.
    """
    output_root = resolve_output_dir(spark, output_dir, sf_dir)
    docs_df = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = get_table_path(output_root, name)
        resume = resume and bool(glob_paths(spark, f"{path}/_SUCCESS"))
        if not resume:
            with replacing(spark, path) as target_path:
                stage(spark, docs_df, sf_dir).write.parquet(target_path)
        docs_df = spark.read.parquet(path)
    return docs_df


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that are already complete",
    )
    args = parser.parse_args()
    with build_session("sidelined corpus pipeline") as spark:
        run_pipeline(spark, args.data_dir, args.output_dir, args.resume)


if __name__ == "__main__":
    main()
