"""Tests for column masks, row filters, tags and grants. All names, addresses and numbers are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from folioguard.functions.masks import (
    PolicyFunction,
    jurisdiction_filter,
    mask_email,
    mask_phone,
    mask_reference,
)
from folioguard.jobs.client_tables import (
    GOVERNED_VIEW,
    MASKED_VIEW,
    copy_table,
    publish_client_views,
    setup_client_tables,
)
from folioguard.jobs.reader_view import READER_VIEW, publish_reader_view, set_grants
from folioguard.jobs.tag_policy import (
    add_table,
    rescan_schema,
    serve_schema,
    set_tag_policy,
)
from folioguard.operators.entitlements import (
    filter_entitled,
    build_persona_views,
    build_visibility_report,
)
from folioguard.operators.policies import (
    MASKED_POLICY,
    MASKED_BY_TAG_POLICY,
    STRICTLY_MASKED_POLICY,
    AccessPolicy,
    apply_policy,
    find_mask_leaks,
)
from folioguard.operators.tags import CLIENT_TAGS, get_column_tags, tag_columns
from folioguard.plans.access import queries
from folioguard.sources.tables import describe_table
from folioguard.sources.tenant import TenantSchema
from tests.support import (
    evaluate_column_function,
    make_dataframe,
    collect_records,
    rows,
)

CLIENTS = [
    {
        "doc_id": "1",
        "jurisdiction": "UK",
        "client_email": "ada@mail.example.org",
        "client_phone": "+44-00-555-0100",
    },
    {
        "doc_id": "2",
        "jurisdiction": "US",
        "client_email": "nodot",
        "client_phone": "123",
        "reference_number": "AB",
    },
    {"doc_id": "3", "jurisdiction": "uk", "extracted_value": Decimal("1.50")},
    {"doc_id": "4"},
]


@pytest.mark.parametrize(
    ("mask", "cases"),
    [
        (
            mask_email,
            {
                "ada@x.co.test": "a***@***.test",
                "📎b": "📎***@***.📎b",
                "a.": "a***@***.",
                "": "***@***.",
            },
        ),
        (mask_phone, {"+44-00-555": "+44--**-****-****", "1": "1-**-****-****"}),
        (mask_reference, {"KYC-ZZ-2025-1": "KYC***-****-***", " a": " a***-****-***"}),
    ],
)
def test_masks(spark, mask, cases):
    assert evaluate_column_function(spark, lambda _: mask("value"), [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_strict_masks_prevent_standard_mask_leaks(spark):
    clients_df = make_dataframe(spark, "client_documents", CLIENTS)
    expected_leaks = [
        ("2", "client_email", 5),
        ("2", "client_phone", 3),
        ("2", "reference_number", 2),
    ]
    assert rows(find_mask_leaks(clients_df, MASKED_POLICY, "doc_id")) == expected_leaks
    assert rows(find_mask_leaks(clients_df, STRICTLY_MASKED_POLICY, "doc_id")) == []


def test_jurisdiction_filter_prevents_sql_injection(spark):
    codes = ["x') OR ('1' = '1", "back\\slash", "{value}"]
    assert evaluate_column_function(
        spark, lambda _: jurisdiction_filter(codes)("value"), [*codes, "UK"]
    ) == [True, True, True, False]
    assert evaluate_column_function(
        spark, lambda _: jurisdiction_filter([])("value"), ["UK"]
    ) == [False]


def test_governed_view_enforces_policy_on_sql_queries(spark, tables):
    tables.add("client_documents", CLIENTS)
    queries.governed_client_view(spark, tables.folder)
    assert rows(spark.sql(f"SELECT doc_id, client_email FROM {GOVERNED_VIEW}")) == [
        ("1", "a***@***.org")
    ]
    assert (
        spark.sql(
            f"SELECT * FROM {GOVERNED_VIEW} WHERE client_email LIKE 'ada%'"
        ).count()
        == 0
    )
    assert rows(
        spark.sql("SELECT mask_phone('+1-555'), filter_jurisdiction('EU ')")
    ) == [("+1-5-**-****-****", False)]


def test_setup_is_idempotent_and_preserves_policies(spark, tables, schema):
    tables.add("client_documents", CLIENTS)
    first_result = rows(setup_client_tables(schema, tag_key="privacy"))
    assert spark.table(f"{schema.name}.{GOVERNED_VIEW}").count() == 4
    publish_client_views(schema)
    assert rows(setup_client_tables(schema, tag_key="privacy")) == first_result

    new_session = spark.newSession()
    assert rows(
        new_session.table(f"{schema.name}.{GOVERNED_VIEW}"), "client_email"
    ) == [("a***@***.org",)]
    assert rows(new_session.sql(f"SELECT {schema.name}.mask_reference('KYC-1')")) == [
        ("KYC***-****-***",)
    ]
    assert (
        new_session.table(f"{schema.name}.client_documents")
        .where("client_email = 'nodot'")
        .count()
        == 1
    )
    copy_table(schema, MASKED_VIEW, "copy")
    assert get_column_tags(schema.read("copy").schema, "privacy") == CLIENT_TAGS


def test_setup_casts_to_declared_types_without_overwriting_input(spark, tables, schema):
    clients_df = make_dataframe(spark, "client_documents", CLIENTS)
    setup_client_tables(
        schema,
        rows=clients_df.select(
            *(col(name).cast("string") for name in clients_df.columns[::-1])
        ),
    )
    assert schema.read("client_documents").dtypes == clients_df.dtypes

    tables.add("client_documents", CLIENTS)
    in_place_schema = TenantSchema(spark, f"{schema.name}_in_place", tables.folder)
    assert set(rows(setup_client_tables(in_place_schema), "row_count")) == {(4,)}


def test_tag_policy_masks_nested_columns(spark, schema):
    ddl = """id int, owner struct<mail: string, role: string>, copies array<string>,
        calls map<string, array<struct<phone: string>>>, card struct<code: string>"""
    full_row = (
        1,
        {"mail": "a@b.test", "role": "x"},
        ["c@d.test"],
        [("k", [{"phone": "+49-1"}])],
        {"code": "KYC-1"},
    )
    tags = {
        "owner.mail": "pii_email",
        "copies": "pii_email",
        "calls.phone": "pii_phone",
        "card": "pii_reference",
    }
    schema.replace(
        "contacts", tag_columns(make_dataframe(spark, ddl, [full_row, {"id": 2}]), tags)
    )
    schema.replace(
        "masked", apply_policy(schema.read("contacts"), MASKED_BY_TAG_POLICY)
    )
    masked_df = schema.read("masked")
    assert rows(masked_df) == [
        (
            1,
            {"mail": "a***@***.test", "role": "x"},
            ["c***@***.test"],
            [("k", [{"phone": "+49--**-****-****"}])],
            {"code": "KYC***-****-***"},
        ),
        (2, None, None, None, None),
    ]
    assert get_column_tags(masked_df.schema) == tags


def test_masking_or_tagging_unknown_column_raises(spark):
    clients_df = make_dataframe(spark, "client_documents", CLIENTS)
    with pytest.raises(ValueError, match="client_mail"):
        apply_policy(clients_df, AccessPolicy(masks={"client_mail": mask_email}))
    with pytest.raises(ValueError, match="client_mail"):
        tag_columns(clients_df, {"client_mail": "pii_email"})


def test_new_grant_applies_to_current_user_on_next_read(spark, tables, schema):
    (user,) = spark.sql("SELECT current_user()").first()
    tables.add("client_documents", CLIENTS)

    def get_visible_doc_ids():
        return rows(
            filter_entitled(
                schema.source("client_documents"), schema.source("entitlements")
            ),
            "doc_id",
        )

    tables.add(
        "entitlements", [("someone else", "regional", "UK"), (user, "regional", None)]
    )
    assert get_visible_doc_ids() == []
    tables.add("entitlements", [(user, "regional", "US"), (user, "analyst", "US")])
    assert get_visible_doc_ids() == [("2",)]


def test_governed_table_copy_is_masked_using_schema_tag_key(spark, tables, schema):
    tables.add(
        "client_documents", [{"client_email": "ada@example.com", "jurisdiction": "US"}]
    )
    setup_client_tables(schema, tag_key="own_key")
    copy_table(schema, GOVERNED_VIEW, "cp")
    reopened_schema = TenantSchema(spark, f"{schema.name}_reopened", schema.location)
    serve_schema(reopened_schema)
    for tenant_schema in (schema, reopened_schema):
        assert rows(spark.table(tenant_schema.sql_name("cp")), "client_email") == [
            ("a***@***.com",)
        ]
        assert spark.table(tenant_schema.sql_name(GOVERNED_VIEW)).count() == 0


def test_rescan_tags_untagged_pii_and_preserves_data_and_existing_tags(spark, schema):
    def query_view(table, condition="true"):
        return rows(
            spark.sql(f"SELECT * FROM {schema.sql_name(table)} WHERE {condition}")
        )

    set_tag_policy(
        schema,
        "key",
        {"pii_email": mask_email, "secret": PolicyFunction("hide", "'hidden'")},
    )
    contacts_df = make_dataframe(
        spark,
        "one string, two string, note string",
        [("ada@example.com", "bo@example.com", "hi")],
    )
    add_table(schema, "contacts", tag_columns(contacts_df, {"one": "secret"}, "key"))
    assert query_view("contacts") == [("hidden", "bo@example.com", "hi")]
    assert rows(rescan_schema(schema)) == [("contacts", "two", "pii_email")]
    copy_table(schema, "contacts", "later")
    assert (
        query_view("contacts")
        == query_view("later")
        == [("hidden", "b***@***.com", "hi")]
    )
    assert (
        query_view("contacts", "two = 'bo@example.com'")
        == rows(rescan_schema(schema))
        == []
    )
    assert rows(schema.read("contacts")) == rows(contacts_df)


def test_reader_view_reflects_current_user_and_grants(spark, tables, schema):
    def read_emails(*grants, condition="true"):
        if grants:
            set_grants(
                schema,
                user,
                make_dataframe(spark, "persona string, jurisdiction string", grants),
            )
        return rows(
            spark.sql(
                f"SELECT client_email FROM {schema.sql_name(READER_VIEW)} WHERE {condition}"
            )
        )

    (user,) = spark.sql("SELECT current_user()").first()
    jurisdiction_by_email = {
        "uk@example.com": "UK",
        "us@example.com": "US",
        "no@example.com": None,
    }
    tables.add(
        "client_documents",
        [
            {"client_email": email, "jurisdiction": code}
            for email, code in jurisdiction_by_email.items()
        ],
    )
    tables.add("entitlements", [("other", "regional", "US")])
    assert publish_reader_view(schema).count() == 0
    assert read_emails(
        ("regional", "UK"), ("regional", "UK"), ("regional", None), ("boss", "US")
    ) == [("uk@example.com",)]
    assert read_emails(("analyst", None), ("regional", "UK")) == [
        ("n***@***.com",),
        ("u***@***.com",),
        ("uk@example.com",),
    ]
    assert read_emails(condition="client_email = 'us@example.com'") == []
    assert read_emails(("compliance", None)) == sorted(zip(jurisdiction_by_email))

    session_user = (
        spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    )
    session_user.set("other")
    try:
        assert spark.table(schema.sql_name(READER_VIEW)).select(
            "client_email"
        ).collect() == [("us@example.com",)]
    finally:
        session_user.remove()


def test_persona_views_match_visibility_report(spark):
    clients_df = make_dataframe(spark, "client_documents", CLIENTS)
    grant_rows = [
        ("all", "compliance", None),
        ("both", "analyst", "US"),
        ("both", "regional", "UK"),
        ("both", "regional", "UK"),
    ]
    grants_df = make_dataframe(
        spark,
        "entitlements",
        [
            *grant_rows,
            ("us", "regional", "US"),
            ("us", "regional", None),
            ("odd", "Analyst", "UK"),
        ],
    )
    visible_df = build_persona_views(
        clients_df, grants_df, ["all", "both", "us", "odd", "unknown"]
    )
    assert rows(visible_df.groupBy("viewer", "is_masked").count()) == [
        ("all", False, 4),
        ("both", False, 1),
        ("both", True, 3),
        ("us", False, 1),
    ]
    assert rows(build_visibility_report(clients_df, grants_df)) == [
        ("all", 4, 0, 0),
        ("both", 1, 3, 0),
        ("odd", 0, 0, 4),
        ("us", 1, 0, 3),
    ]


def test_table_detail_excludes_empty_files(spark, tables):
    for batch in (CLIENTS, [], CLIENTS[:1]):
        tables.add("client_documents", batch)
    first_file, _, last_file = sorted(
        Path(tables.folder, "client_documents.parquet").iterdir()
    )
    (detail,) = collect_records(
        describe_table(spark, tables.folder, "client_documents")
    )
    assert (detail["num_rows"], detail["num_columns"], detail["num_files"]) == (
        5,
        13,
        2,
    )
    assert detail["size_bytes"] == first_file.stat().st_size + last_file.stat().st_size
    assert detail["last_modified"].timestamp() == pytest.approx(
        last_file.stat().st_mtime, abs=1
    )
