"""Load the labelled test corpus, and plan and review prompt version runs against it."""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    pmod,
    when,
)

from folioguard.functions.columns import named_struct
from folioguard.functions.facts import claims
from folioguard.functions.json_text import indented_json, json_string_array
from folioguard.functions.text import render_prompt, strip_fences
from folioguard.functions.verdicts import CORRECTNESS, GUIDELINES, first_verdict
from folioguard.operators.extraction import with_parsed_answer
from folioguard.operators.judging import judge_failed
from folioguard.operators.prompts import VERSION_KEY
from folioguard.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
)
from folioguard.session import get_shuffle_partitions

RUN_KEY = [*VERSION_KEY, "doc_id"]
SUMMARY_FIELDS = ("fund_name", "isin", "risk_rating", "ongoing_charges")
NOT_AVAILABLE = "N/A"


def load_corpus(corpus: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """Deduplicate test documents by ``doc_id``, parse their ``facts`` and add a validation ``status``.

    If ``corpus`` is empty, ``fallback`` is used instead. It must have the same schema.
    """
    if fallback is not None and corpus.isEmpty():
        warnings.warn(
            "The test corpus is empty; using the fallback corpus.", stacklevel=2
        )
        corpus = fallback
    documents = corpus.dropDuplicates(["doc_id"]).withColumn(
        "facts", json_string_array(col("expected_facts"))
    )
    return documents.selectExpr(
        "doc_id",
        "doc_type",
        "parsed_text",
        "facts",
        """CASE WHEN coalesce(parsed_text, '') = '' THEN 'no_text'
                WHEN facts IS NULL THEN 'bad_facts'
                WHEN size(facts) = 0 THEN 'no_facts'
                ELSE 'ok' END AS status""",
    )


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Add the reference columns used by the scorers: ``lower_text``, and ``claims`` parsed from ``facts``."""
    lower_text = lower(coalesce("parsed_text", lit("")))
    return documents.withColumns(
        {"lower_text": lower_text, "claims": claims(col("facts"))}
    )


def join_documents(
    responses: DataFrame, corpus: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join responses to their document's text and facts. By default, unmatched responses are dropped.

    Each document is prepared once, regardless of its response count. The planner greatly underestimates
    the in-memory size of text, so neither side is ever broadcast.
    """
    joined = lookup_join(
        responses, prepare_documents(corpus).hint("merge"), ["doc_id"], how
    )
    return joined.fillna("", "lower_text")


def build_run_grid(corpus: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the Cartesian product of the test documents and the given prompt versions.

    Uses a salted join: documents are hashed into buckets and the versions are replicated to each bucket.
    This distributes rows evenly across the cluster, and neither side has to fit in memory.
    """
    num_buckets = get_shuffle_partitions(corpus.sparkSession)
    documents = corpus.withColumn("_tile", pmod(F.hash("doc_id"), lit(num_buckets)))
    replicated = versions.select(*VERSION_KEY).withColumn(
        "_tile", expr(f"explode(sequence(0, {num_buckets - 1}))")
    )
    return documents.join(broadcast_if_small(replicated), "_tile").drop("_tile")


def plan_runs(
    corpus: DataFrame, versions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the run grid with each run's ``prompt_text``, ``attempts`` count and ``needs_call`` flag."""
    history = responses.groupBy(*RUN_KEY).agg(
        count("*").alias("attempts"),
        expr("bool_or(response IS NOT NULL AND error_message IS NULL) AS answered"),
    )
    # Join document text and templates last to avoid shuffling a copy of them for every run.
    runs = join_documents(
        build_run_grid(corpus.select("doc_id"), versions).join(
            history, RUN_KEY, "left"
        ),
        corpus,
    )
    templates = broadcast_if_small(versions.select(*VERSION_KEY, "template"))
    return lookup_join(runs, templates, VERSION_KEY).select(
        *RUN_KEY,
        render_prompt(col("template"), col("parsed_text")).alias("prompt_text"),
        expr("coalesce(attempts, 0) AS attempts"),
        expr("parsed_text IS NOT NULL AND answered IS NOT TRUE AS needs_call"),
    )


def build_judge_cases(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the judge inputs ``query``, ``parsed_text`` and ``facts``, dropping responses with no matching document."""
    query = concat(lit("Extract structured data from document "), "doc_id").alias(
        "query"
    )
    return join_documents(responses, corpus).select(
        *responses.columns, query, "parsed_text", "facts"
    )


def find_unfinished_runs(responses: DataFrame) -> DataFrame:
    """Return each run's latest attempt if it has no response or the judge failed on it."""
    latest_ids = responses.groupBy(*RUN_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    return responses.where(isnull("response") | judge_failed()).join(
        latest_ids, latest_ids.columns, "left_semi"
    )


def review_runs(
    corpus: DataFrame, versions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the run grid with each run's latest cleaned response, summary fields, verdicts and rationales."""
    latest = latest_per_key(
        responses.select(
            *RUN_KEY, "response_id", "response", "error_message", "verdicts"
        ),
        RUN_KEY,
        ["response_id"],
    )
    runs = with_parsed_answer(
        build_run_grid(corpus, versions).join(latest, RUN_KEY, "left"), col("response")
    )
    verdicts = {scorer: first_verdict(scorer) for scorer in (CORRECTNESS, GUIDELINES)}
    return runs.select(
        *RUN_KEY,
        "doc_type",
        col("facts").alias("expected_facts"),
        col("unfenced").alias("response"),
        "error_message",
        *(
            get_display_value(col("answer"), lit(name)).alias(name)
            for name in SUMMARY_FIELDS
        ),
        *(entry["verdict"].alias(scorer) for scorer, entry in verdicts.items()),
        *(
            entry["rationale"].alias(f"{scorer}_rationale")
            for scorer, entry in verdicts.items()
        ),
    )


def get_display_value(answer: Column, key: Column) -> Column:
    """Return ``answer[key]`` for reporting: null for a JSON null, or 'N/A' if the key is missing."""
    return when(array_contains(map_keys(answer), key), answer[key]).otherwise(
        NOT_AVAILABLE
    )


def clean_responses(responses: DataFrame) -> DataFrame:
    """Add ``unfenced``, ``is_json`` and ``normalized`` (pretty-printed JSON, or the unfenced text if invalid)."""
    unfenced = responses.withColumn("unfenced", strip_fences(col("response")))
    indented = unfenced.withColumn("normalized", indented_json(col("unfenced")))
    return indented.withColumns(
        {
            "is_json": isnotnull("normalized"),
            "normalized": coalesce("normalized", "unfenced"),
        }
    )


def eval_records(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Convert responses to evaluation records with ``inputs``, ``outputs``, ``expectations`` and the source text."""
    query = format_string(
        "Extract structured data from this %s document (prompt: %s)",
        coalesce("doc_type", lit("unknown")),
        "prompt_version",
    )
    return join_documents(responses.where("response IS NOT NULL"), corpus).select(
        "response_id",
        "prompt_name",
        "doc_id",
        col("parsed_text").alias("source_text"),
        named_struct(query=query).alias("inputs"),
        named_struct(response=strip_fences(col("response"))).alias("outputs"),
        named_struct(expected_facts=col("facts")).alias("expectations"),
    )
