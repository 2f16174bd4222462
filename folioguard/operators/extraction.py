"""Extract the nine typed gold fields from parsed text using rules, a model, or stored model replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from folioguard.functions.fields import GOLD_FIELDS
from folioguard.functions.json_text import has_string_value, json_object
from folioguard.functions.labels import labelled_fields
from folioguard.functions.text import (
    is_full_match,
    render_prompt,
    strip_fences,
    extract_tenant,
)
from folioguard.operators.parsing import FILE_KEY, is_extractable, parse_replies
from folioguard.operators.relational import lookup_join
from folioguard.sources.tables import CATALOG

INVALID_JSON = "invalid JSON"
# The extraction prompt's name, and a regex for its fully qualified registry name that captures the tenant.
EXTRACTOR = "doc_extractor"
EXTRACTOR_NAME_PATTERN = rf"\A{CATALOG}\.([^.]+)\.{EXTRACTOR}\z"
# The pipeline stages that a file can reach, in order.
FUNNEL_STAGES = ("uploaded", "answered", "parsed", "extractable", "extracted")


def extractor_name(tenant: Column) -> Column:
    """Return the registry name of a tenant's extraction prompt."""
    return concat(lit(f"{CATALOG}."), tenant, lit(f".{EXTRACTOR}"))


def with_parsed_answer(df: DataFrame, response: Column) -> DataFrame:
    """Add ``unfenced`` (the response without code fences) and ``answer`` (its parsed JSON object, or null)."""
    unfenced = df.withColumn("unfenced", strip_fences(response))
    # Use a generator to parse once per row. With a projection, Spark would inline the parsing into downstream filters.
    return unfenced.withColumn("answer", explode(array(json_object(col("unfenced")))))


def decode_entities(df: DataFrame) -> DataFrame:
    """Decode a model's ``response`` into the gold fields and ``extraction_error``.

    A row with an ``error_message``, or whose response is not a single JSON object, gets an error and null
    fields. A non-integer risk rating sets only that field to null.
    """
    answer = col("answer")
    error = col("error_message")
    fields = {name: answer[name] for name in GOLD_FIELDS}
    rating = fields["risk_rating"]
    is_negative_number = is_full_match(rating, "-[0-9]+") & ~has_string_value(
        col("unfenced"), lit("risk_rating")
    )
    fields["risk_rating"] = when(
        is_full_match(rating, "[0-9]+") | is_negative_number, rating.try_cast("int")
    )
    fields["extraction_error"] = coalesce(error, when(isnull(answer), INVALID_JSON))
    parsed = with_parsed_answer(df, when(isnull(error), col("response")))
    return parsed.withColumns(fields).drop("unfenced", "answer")


def decode_replies(replies: DataFrame) -> DataFrame:
    """Apply ``decode_entities`` to stored replies, which hold the model output in ``extraction_result``."""
    return decode_entities(replies.select("*", "extraction_result.*"))


def extract_by_rule(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Add the gold fields by parsing the text's title and labelled lines."""
    return df.drop(*GOLD_FIELDS).select(
        "*", inline(array(labelled_fields(col(text_col))))
    )


def render_tenant_prompts(
    parsed: DataFrame, prompts: DataFrame, prompt_name: Column | None = None
) -> DataFrame:
    """Return the extractable documents with their rendered prompt in ``prompt_text``.

    ``prompts`` has one ``prompt_version`` and ``template`` per name. ``prompt_name`` defaults to the
    extraction prompt of the tenant in the file path. Documents with no matching prompt are kept, with nulls.
    """
    if prompt_name is None:
        prompt_name = extractor_name(extract_tenant(col("file_path")))
    docs = parsed.where(is_extractable()).withColumn("prompt_name", prompt_name)
    templates = prompts.select("prompt_name", "prompt_version", "template")
    rendered = render_prompt(col("template"), col("full_text"))
    return (
        lookup_join(docs, templates, ["prompt_name"], "left")
        .withColumn("prompt_text", rendered)
        .drop("template")
    )


def decode_answers(responses: DataFrame) -> DataFrame:
    """Apply ``decode_entities`` to responses to ``render_tenant_prompts``. Rows without a prompt get an error."""
    error = when(isnull("prompt_version"), "no prompt for tenant").otherwise(
        col("error_message")
    )
    return decode_entities(responses.withColumn("error_message", error))


def build_stage_funnel(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Count the files that reached each stage per tenant, based on each file's latest attempt."""
    stage_index = FUNNEL_STAGES.index
    stage_reached = (
        when(isnotnull("parse_error"), stage_index("answered"))
        .when(~is_extractable(), stage_index("parsed"))
        .when(isnotnull("extraction_error"), stage_index("extractable"))
        .otherwise(stage_index("extracted"))
    )
    # Reduce each attempt to its stage index first to avoid shuffling document text.
    attempts = decode_replies(parse_replies(replies)).select(
        *FILE_KEY, "reply_id", stage_reached.alias("reached")
    )
    progress = attempts.groupBy(*FILE_KEY).agg(
        max_by("reached", "reply_id").alias("reached")
    )
    counts = (
        expr(f"count_if(coalesce(reached, 0) >= {stage_index(name)}) AS {name}_files")
        for name in FUNNEL_STAGES
    )
    return (
        files.join(progress, FILE_KEY, "left")
        .groupBy(extract_tenant(col("file_path")).alias("tenant"))
        .agg(*counts)
    )
