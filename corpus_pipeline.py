"""Clean, deduplicate, mix and shard raw documents into training data.

Usage: corpus_pipeline.py DATA_DIR OUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from rampwise.llm import stages
from rampwise.llm.sharding import write_shards
from rampwise.session import build_session

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_class),
    ("decontamination", stages.keep_uncontaminated),
    ("source_mixing", stages.mix_to_weights),
    ("sharding", stages.split_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, `labels` and `benchmark`, returning the sharded documents."""
    return stages.run_stages(spark, STAGES, data_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    write_shards(run(build_session("corpus pipeline"), sys.argv[1]), sys.argv[2])
