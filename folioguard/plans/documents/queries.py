"""Named queries for document parsing and field extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from folioguard.functions.fields import GOLD_FIELDS
from folioguard.functions.labels import asset_class, management_company
from folioguard.functions.times import utc_date
from folioguard.jobs.document_stages import model_stages
from folioguard.jobs.documents import extract_replies, write_review_queue
from folioguard.jobs.model_calls import call_model_cached
from folioguard.models.document_type import DocumentTypeClassifier
from folioguard.models.offline import digest_model, echo_model
from folioguard.models.pdf_text import read_pdf_text
from folioguard.operators import expectations, extraction, parsing
from folioguard.operators.inference import Model
from folioguard.operators.parsing import FILE_KEY, Parser
from folioguard.plans.inputs import read_corpus, read_production_prompts
from folioguard.session import new_scratch_path
from folioguard.sources.tables import read_table
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming import documents, gold

_PARSED_COLUMNS = (*FILE_KEY, "full_text", "element_count", "page_count", "parse_error")


def process_pdf_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploaded PDFs to gold, using recorded hosted-service replies for parsing and extraction."""
    return documents.process_pdf_documents(TenantSchema.scratch(spark, folder))


def process_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploaded text and HTML files to gold without calling external services."""
    entities = documents.process_text_documents(TenantSchema.scratch(spark, folder))
    return entities.select(
        *FILE_KEY, "full_text", "page_count", *GOLD_FIELDS, "extracted_at"
    )


def process_documents_with_model(
    spark: SparkSession,
    folder: str,
    model: Model = Model(echo_model),
    parser: Parser = read_pdf_text,
) -> DataFrame:
    """Stream uploads of all formats to gold, using the given parser and model with the production prompts."""
    schema = TenantSchema.scratch(spark, folder)
    stages = model_stages(schema, model, read_production_prompts(spark, folder), parser)
    return documents.process_documents(schema, stages)


def persist_parsed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the hosted parser's successful replies into a persistent table."""
    return documents.persist_parsed_replies(TenantSchema.scratch(spark, folder))


def upsert_current_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest successful extraction for each file from the gold stream."""
    return gold.upsert_current_extractions(TenantSchema.scratch(spark, folder))


def govern_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold stream for analysts, filtering to allowed jurisdictions and omitting source text."""
    return gold.publish_extractions(TenantSchema.scratch(spark, folder))


def silver_parsed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text, page count and parse error for each parser reply."""
    parsed = parsing.parse_replies(_read_replies(spark, folder))
    return parsed.select(
        "reply_id", *FILE_KEY, "full_text", "page_count", "parse_error", "parsed_at"
    )


def decode_gold_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each model reply into the nine typed gold fields or an extraction error."""
    decoded = extraction.decode_replies(
        _read_replies(spark, folder).where("extraction_result IS NOT NULL")
    )
    return decoded.select(
        "reply_id", "file_path", *GOLD_FIELDS, "extraction_error", "extracted_at"
    )


def refresh_unparsed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PDFs that still need the hosted parser, with the reason for each."""
    return parsing.find_unparsed_files(
        _list_pdf_files(spark, folder), read_table(spark, folder, "service_replies")
    )


def expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the replies that pass and fail each data quality rule per day."""
    checked = expectations.check_replies(_read_replies(spark, folder))
    return expectations.expectation_counts(
        checked.withColumn("parsed_day", utc_date(col("parsed_at"))), "parsed_day"
    )


def expectation_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files whose latest attempt fails a data quality rule, with the failed rules."""
    return write_review_queue(TenantSchema.scratch(spark, folder))


def render_extraction_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render each tenant's production prompt for every document eligible for extraction."""
    parsed = parsing.parse_replies(_read_replies(spark, folder))
    rendered = extraction.render_tenant_prompts(
        parsed, read_production_prompts(spark, folder)
    )
    return rendered.select("reply_id", "prompt_name", "prompt_version", "prompt_text")


def document_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the uploaded PDFs that reach each pipeline stage per tenant."""
    return extraction.build_stage_funnel(
        _list_pdf_files(spark, folder), _read_replies(spark, folder)
    )


def parse_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse plain-text uploads into paragraphs and pages."""
    return parsing.parse_documents(
        _files(spark, folder, "txt"), formats=["txt"]
    ).select(*_PARSED_COLUMNS)


def parse_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Extract text from HTML uploads, stripping markup, scripts and styles."""
    return parsing.parse_documents(
        _files(spark, folder, "html"), formats=["html"]
    ).select(*_PARSED_COLUMNS)


def decode_pdf_files(
    spark: SparkSession, folder: str, parser: Parser = read_pdf_text
) -> DataFrame:
    """Parse PDF and TIFF files. The default parser reads plain text layers and does not perform OCR."""
    files = _files(spark, folder, "pdf", "tif", "tiff")
    return parsing.parse_documents(files, parser, formats=[]).select(*_PARSED_COLUMNS)


def extract_labelled_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Run rule-based extraction of the nine gold fields on each test document."""
    return extraction.extract_by_rule(read_corpus(spark, folder), "parsed_text").select(
        "doc_id", *GOLD_FIELDS
    )


def extract_fund_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the asset class and management company for each stored extraction using rules."""
    text = col("full_text")
    return read_table(spark, folder, "extracted_entities", spread=True).select(
        "file_path",
        "extracted_at",
        asset_class(text).alias("asset_class"),
        management_company(text).alias("management_company"),
    )


def batch_model_calls(
    spark: SparkSession, folder: str, model: Model = Model(digest_model)
) -> DataFrame:
    """Return one cached model response or error per test document. Uses an offline stub by default."""
    prompts = read_corpus(spark, folder).selectExpr(
        "doc_id", "'Extract as JSON: ' || parsed_text AS prompt_text"
    )
    responses = call_model_cached(TenantSchema.scratch(spark, folder), prompts, model)
    return responses.select("doc_id", "response", "error_message")


def model_field_extraction(
    spark: SparkSession, folder: str, model: Model = Model(echo_model)
) -> DataFrame:
    """Extract the gold fields from each parsed document with a model. Uses an offline stub by default."""
    return extract_replies(TenantSchema.scratch(spark, folder), model)


def learn_document_type(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train a document type classifier on the test corpus, save it, and classify every stored text."""
    classifier = DocumentTypeClassifier.train(read_corpus(spark, folder))
    classifier.save(model_path or new_scratch_path(spark))
    texts = read_table(spark, folder, "extracted_entities", spread=True).where(
        "full_text IS NOT NULL"
    )
    classified = classifier.classify(texts)
    return classified.selectExpr(
        "file_path", "extracted_at", "doc_type AS recorded_type", "predicted_type"
    )


def _read_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_replies", spread=True)


def _files(spark: SparkSession, folder: str, *extensions: str) -> DataFrame:
    return parsing.deduplicate_files(
        parsing.filter_by_extension(
            read_table(spark, folder, "raw_documents"), *extensions
        )
    )


def _list_pdf_files(spark: SparkSession, folder: str) -> DataFrame:
    file_metadata = read_table(spark, folder, "raw_documents").drop("content")
    return parsing.filter_by_extension(file_metadata, "pdf").dropDuplicates(FILE_KEY)
