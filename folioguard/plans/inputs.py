"""Input readers shared by the named query modules."""

from pyspark.sql import DataFrame, SparkSession

from folioguard.operators.corpus import load_corpus
from folioguard.operators.prompts import (
    filter_valid_moves,
    load_prompts,
    get_release_state,
)
from folioguard.sources.tables import read_table


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the test corpus with one row per document."""
    return load_corpus(read_table(spark, folder, "eval_test_corpus"))


def read_registry(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the prompt versions and the valid alias moves."""
    versions = read_table(spark, folder, "prompt_versions")
    return versions, filter_valid_moves(
        read_table(spark, folder, "prompt_aliases"), versions
    )


def read_release_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging, production and previous versions of each prompt."""
    _, alias_moves = read_registry(spark, folder)
    return get_release_state(alias_moves)


def read_production_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the production version of each prompt that has one."""
    return load_prompts(*read_registry(spark, folder))
