"""Tests for the prompt registry and release reviews. All prompts, users and verdicts are synthetic."""

import pytest

from folioguard.jobs import registry_reports
from folioguard.jobs.registry import (
    REJECTED_SUBMISSIONS_TABLE,
    load_prompt,
    register_and_promote,
    register_prompt,
    register_versions,
    roll_back,
    set_alias,
)
from folioguard.jobs.registry_store import MOVES_TABLE, PromptRegistry
from folioguard.jobs.releases import (
    AUDIT_TABLE,
    RELEASE_RESPONSES_TABLE,
    ReleaseBlocked,
    ReviewIncomplete,
    review_releases,
    review_with_judge,
)
from folioguard.models.offline import echo_model
from folioguard.operators.inference import Model
from folioguard.plans.prompts import queries
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.aliases import apply_alias_moves
from tests import plain
from tests.support import (
    NOW,
    CallCounter,
    register_prompts,
    time_ago,
    make_audit_event,
    make_dataframe,
    keyed,
    rows,
)


def make_submission_event(event_id, name, template="t", at=NOW, status=200):
    return make_audit_event(
        event_id,
        at,
        "submitPrompt",
        status=status,
        prompt_name=name,
        template=template,
        commit_message="why",
    )


def add_scores(tables, scores_by_version):
    """Add one judged response per score for each prompt version, along with matching corpus rows."""
    runs = [
        (name, version, f"d{n}", score)
        for (name, version), scores in scores_by_version.items()
        for n, score in enumerate(scores)
    ]
    responses = [
        (
            response_id,
            name,
            version,
            doc_id,
            NOW,
            "{}",
            None,
            [{"scorer": "correctness", "score": score}],
        )
        for response_id, (name, version, doc_id, score) in enumerate(runs)
    ]
    tables.add("eval_responses", responses)
    tables.add("eval_test_corpus", [{"doc_id": doc_id} for _, _, doc_id, _ in runs])


def test_submissions_are_versioned_in_order_and_deduplicated(tables, schema):
    register_prompts(tables, {"old": {"dev": 3}})
    initial_events = [
        make_submission_event(2, "old", at=time_ago(hours=1)),
        make_submission_event(1, "old"),
        make_submission_event(1, "old"),
    ]
    invalid_events = [
        make_submission_event(4, ""),
        make_submission_event(5, "old", None),
        make_submission_event(6, "old", "x" * 100_001),
    ]
    tables.add(
        "access_audit",
        [
            *initial_events,
            make_submission_event(3, "new", "📎" * 100_000),
            *invalid_events,
            make_submission_event(7, "old", status=403),
        ],
    )
    expected = [("new", 1, 3), ("old", 4, 2), ("old", 5, 1)]
    assert (
        rows(register_versions(schema), "prompt_name", "prompt_version", "event_id")
        == expected
    )

    tables.add(
        "access_audit",
        [
            make_submission_event(1, "old"),
            make_submission_event(8, "old", at=time_ago(days=3)),
        ],
    )
    assert rows(
        register_versions(schema), "prompt_name", "prompt_version", "event_id"
    ) == [*expected, ("old", 6, 8)]
    assert PromptRegistry(schema).versions().count() == 7
    reasons = keyed(schema.read(REJECTED_SUBMISSIONS_TABLE), "event_id", "rejection")
    assert reasons == {4: "no prompt name", 5: "no template", 6: "template too long"}


def test_promotion_and_rollback_are_idempotent(tables, schema):
    register_prompts(tables, {"p": {"production": 1}})
    # This alias move references a version that does not exist yet and is timestamped after the job's own moves.
    tables.add("prompt_aliases", [(90, "p", "production", 2, time_ago(days=-5), None)])
    tables.add(
        "access_audit",
        [make_submission_event(1, "p"), make_submission_event(2, "p", "newest")],
    )
    for _ in range(2):
        assert rows(register_and_promote(schema, "desk", NOW)) == [
            ("p", 2, 3, 3, 3, 1, "newest...")
        ]

    assert rows(roll_back(schema, ["p"], "desk", NOW)) == [("p", 3, 1, "rolled_back")]
    moves = rows(PromptRegistry(schema).moves(), "move_id", "actor")
    assert rows(roll_back(schema)) == [("p", 1, 1, "unchanged")]
    assert rows(register_and_promote(schema), "production_version") == [(1,)]
    assert rows(PromptRegistry(schema).moves(), "move_id", "actor") == moves
    assert len({move[0] for move in moves}) == len(moves)
    assert [actor for _, actor in moves] == [None, *["desk"] * 4]


def test_set_alias_requires_existing_version(spark, tables, schema):
    schema_ddl = "event_id long, prompt_name string, template string, commit_message string, author string"
    register_versions(
        schema,
        make_dataframe(
            spark,
            f"{schema_ddl}, created_at timestamp",
            [(1, "p", "t", None, None, NOW)],
        ),
    )
    with pytest.raises(ValueError, match="no version 2"):
        set_alias(schema, "p", "staging", 2)
    for _ in range(2):
        aliases_df = set_alias(schema, "p", "staging", 1, "desk")
        assert rows(aliases_df, "alias_name", "prompt_version", "actor") == [
            ("staging", 1, "desk")
        ]
    assert schema.read(MOVES_TABLE).count() == 1


def test_manually_registered_prompt_keeps_tags_and_persists_after_job_rerun(
    tables, schema
):
    tables.add("access_audit", [make_submission_event(1, "p")])
    register_and_promote(schema, as_of=NOW)
    registered_df = register_prompt(
        schema, "p", "it's ${x} {{doc_text}}", "by hand", {"use_case": "kiid"}, "desk"
    )
    assert rows(registered_df, "prompt_version", "tags") == [
        (2, [("author", "desk"), ("use_case", "kiid")])
    ]
    set_alias(schema, "p", "production", 2)
    assert rows(register_and_promote(schema), "production_version") == [(2,)]

    assert rows(load_prompt(schema, "prompts:/p@production"), "template") == [
        ("it's ${x} {{doc_text}}",)
    ]
    assert rows(
        load_prompt(schema, "prompts:/p@production", NOW), "prompt_version"
    ) == [(1,)]
    with pytest.raises(LookupError, match="unknown_version"):
        load_prompt(schema, "prompts:/p/3")
    with pytest.raises(ValueError, match="template too long"):
        register_prompt(schema, "p", "x" * 100_001)


def test_rolls_back_only_specified_prompts(tables, schema):
    aliases = {"production": 2, "production_previous": 1}
    register_prompts(tables, {"a": aliases, "b": aliases, "c": {"production": 1}})
    assert rows(roll_back(schema, ["a", "c"]), "prompt_name", "outcome") == [
        ("a", "rolled_back"),
        ("c", "no_previous"),
    ]
    assert keyed(
        PromptRegistry(schema).state(), "prompt_name", "production_version"
    ) == {"a": 1, "b": 2, "c": 1}


def test_release_review_records_decisions_and_updates_aliases(tables, schema):
    aliases = {"production": 1, "staging": 2}
    register_prompts(
        tables,
        {
            "first": {"staging": 1},
            "tie": aliases,
            "worse": aliases,
            "untested": aliases,
            "unstaged": {"production": 1},
        },
    )
    add_scores(
        tables,
        {
            ("first", 1): [0.7] * 3,
            ("tie", 1): [0.8],
            ("tie", 2): [0.7, 0.9],
            ("worse", 1): [0.9],
            ("worse", 2): [0.8995],
        },
    )
    with pytest.raises(ReleaseBlocked, match="2 release") as exc_info:
        review_releases(schema)
    assert rows(exc_info.value.decisions, "prompt_name", "decision", "reason") == [
        (
            "first",
            "PROMOTE",
            "No existing production prompt. Staging v1 meets threshold (0.700 >= 0.7)",
        ),
        ("tie", "PROMOTE", "Staging v2 (0.800) >= Production v1 (0.800)"),
        ("untested", "BLOCK", "Staging v2 correctness (0.000) below threshold (0.7)"),
        (
            "worse",
            "BLOCK",
            "Staging v2 (0.900) < Production v1 (0.900). Regression detected.",
        ),
    ]
    assert rows(schema.read(AUDIT_TABLE)) == rows(exc_info.value.decisions)

    assert rows(review_releases(schema, ["tie"], min_correctness=0.8), "decision") == [
        ("PROMOTE",)
    ]
    assert schema.read(AUDIT_TABLE).count() == 5
    assert rows(PromptRegistry(schema).state(["first", "tie", "worse"])) == [
        ("first", 1, 1, None),
        ("tie", 2, 2, 1),
        ("worse", 2, 1, None),
    ]


def test_review_with_model_runs_staging_and_production_versions_first(tables, schema):
    templates = ["nothing to read", "{{doc_text}}", "never staged"]
    tables.add(
        "prompt_versions",
        [("p", n, text, None, None, NOW) for n, text in enumerate(templates, start=1)],
    )
    tables.add(
        "prompt_aliases",
        [(1, "p", "production", 1, NOW, None), (2, "p", "staging", 2, NOW, None)],
    )
    tables.add(
        "eval_test_corpus", [("d", None, "Risk Rating: 4", '["Risk rating is 4"]')]
    )
    decisions_df = review_releases(schema, model=Model(echo_model))
    assert rows(decisions_df, "reason") == [
        ("Staging v2 (1.000) >= Production v1 (0.000)",)
    ]
    assert rows(schema.log("eval_responses"), "prompt_version") == [(1,), (2,)]


def test_review_uses_fallback_corpus_and_release_appears_in_tenant_reports(spark):
    schema = TenantSchema.scratch(spark)
    for version, (alias, template) in enumerate(
        {"production": "blind", "staging": "{{doc_text}}"}.items(), start=1
    ):
        register_prompt(schema, "p", template)
        set_alias(schema, "p", alias, version, "desk")
    fallback_df = make_dataframe(
        spark,
        "eval_test_corpus",
        [("d", None, "Risk Rating: 4", '["Risk rating is 4"]')],
    )
    review_kwargs = {
        "model": Model(echo_model),
        "fallback_corpus": fallback_df,
        "actor": "review",
    }

    with pytest.warns(UserWarning, match="fallback"), pytest.raises(ReleaseBlocked):
        review_releases(schema, min_correctness=1.5, **review_kwargs)
    differences_df = registry_reports.compare_staging(schema).where("differs")
    assert rows(differences_df, "field_name", "production_value", "staging_value") == [
        ("risk_rating", None, "4")
    ]

    with pytest.warns(UserWarning, match="fallback"):
        review_releases(schema, **review_kwargs)
    aliases = keyed(registry_reports.list_prompts(schema), "prompt_version", "aliases")
    assert aliases == {1: ["production_previous"], 2: ["production", "staging"]}
    assert rows(
        registry_reports.release_history(schema), "prompt_version", "actor"
    ) == [(1, "desk"), (2, "review")]
    assert rows(
        registry_reports.unapproved_releases(schema), "prompt_version", "finding"
    ) == [(1, "not_reviewed")]


def test_rows_arriving_after_manual_update_are_visible_to_all_registry_readers(
    tables, schema
):
    register_prompts(tables, {"p": {"production": 1, "dev": 2}})
    tables.add("prompt_aliases", [(2, "p", "staging", 3, NOW, None)])
    assert keyed(apply_alias_moves(schema), "alias_name", "prompt_version") == {
        "production": 1,
        "dev": 2,
    }
    set_alias(schema, "p", "production", 2)
    tables.add("prompt_versions", [("p", 3, "late", None, None, NOW)])
    tables.add("prompt_aliases", [(3, "p", "dev", 3, NOW, None)])

    alias_versions = keyed(apply_alias_moves(schema), "alias_name", "prompt_version")
    assert alias_versions == {"production": 2, "staging": 3, "dev": 3}
    assert alias_versions == {
        alias: load_prompt(schema, f"prompts:/p@{alias}").first().prompt_version
        for alias in alias_versions
    }
    assert rows(
        review_releases(schema, raise_on_block=False),
        "staging_version",
        "production_version",
    ) == [(3, 2)]


def test_conflicting_source_version_does_not_overwrite_registered_template(
    tables, schema
):
    register_prompt(schema, "p", "own")
    tables.add("prompt_versions", [("p", 1, "supplied", None, None, NOW)])
    assert rows(PromptRegistry(schema).versions(), "prompt_version", "template") == [
        (1, "own")
    ]


@pytest.mark.parametrize("on_own_answers", [False, True])
def test_outage_defers_decision_and_rerun_retries_only_failed_calls(
    tables, schema, tmp_path, on_own_answers
):
    def inject_failure(trigger, model_fn):
        def flaky_model(prompt, **settings):
            if trigger and trigger in prompt:
                raise ConnectionError("down")
            return model_fn(prompt)

        return flaky_model

    def run_review(model_fails_on=None, judge_fails_on=None):
        model = model_calls.model(inject_failure(model_fails_on, echo_model))
        judge = judge_calls.model(inject_failure(judge_fails_on, plain.literal_judge))
        if on_own_answers:
            return review_with_judge(schema, "p", model, judge)
        return review_releases(schema, model=model, judge=judge)

    model_calls = CallCounter(tmp_path)
    judge_calls = CallCounter(tmp_path)
    templates = {1: "Old: {{doc_text}}", 2: "{{doc_text}}"}
    tables.add(
        "prompt_versions",
        [("p", version, text, None, None, NOW) for version, text in templates.items()],
    )
    tables.add(
        "prompt_aliases",
        [(1, "p", "production", 1, NOW, None), (2, "p", "staging", 2, NOW, None)],
    )
    codes = ("XA1", "XB2", "XC3")
    tables.add(
        "eval_test_corpus",
        [(code, None, f"ISIN: {code}", f'["ISIN is {code}"]') for code in codes],
    )

    with pytest.raises(ReviewIncomplete, match="4 call"):
        run_review("XA1", "XB2")
    assert (
        model_calls.take(),
        judge_calls.take(),
        schema.log(AUDIT_TABLE).count(),
    ) == (6, 4, 0)
    assert rows(run_review(), "reason") == [
        ("Staging v2 (1.000) >= Production v1 (0.000)",)
    ]
    assert (
        model_calls.take(),
        judge_calls.take(),
        schema.log(AUDIT_TABLE).count(),
    ) == (2, 4, 1)
    assert rows(PromptRegistry(schema).state()) == [("p", 2, 2, 1)]
    assert schema.exists(RELEASE_RESPONSES_TABLE) == on_own_answers


def test_judged_review_counts_only_usable_documents_and_ignores_logged_responses(
    spark, tables
):
    tables.add("prompt_versions", [("p", 1, "{{doc_text}}", None, None, NOW)])
    tables.add("prompt_aliases", [(1, "p", "staging", 1, NOW, None)])
    documents = [
        ("right", "ISIN: A", '["ISIN is A"]'),
        ("wrong", "ISIN: B", '["ISIN is A"]'),
        ("bare", "x", "[]"),
    ]
    tables.add(
        "eval_test_corpus",
        [(doc_id, None, text, facts) for doc_id, text, facts in documents * 2],
    )
    tables.add(
        "eval_responses",
        [
            (
                1,
                "p",
                1,
                "wrong",
                NOW,
                "{}",
                None,
                [{"scorer": "correctness", "verdict": "yes"}],
            )
        ],
    )
    decision_df = queries.judged_release_review(
        spark, tables.folder, "p", Model(echo_model), Model(plain.literal_judge)
    )
    assert rows(decision_df.drop("decided_at")) == [
        (
            "p",
            1,
            None,
            0.5,
            1.0,
            None,
            "BLOCK",
            "Staging v1 correctness (0.500) below threshold (0.7)",
            2,
        )
    ]


def test_prompt_uri_resolves_as_of_call_time(spark, tables):
    tables.add("prompt_versions", [("p", n, "t", f"v{n}", None, NOW) for n in (1, 2)])
    moves = [(1, 1, time_ago(hours=2)), (2, 1, NOW), (3, 2, NOW), (4, 9, NOW)]
    tables.add(
        "prompt_aliases",
        [
            (move_id, "p", "live", version, moved_at, None)
            for move_id, version, moved_at in moves
        ],
    )
    cases = [
        ("prompts:/p@live", NOW, 2, "resolved"),
        ("prompts:/p@live", time_ago(microseconds=1), 1, "resolved"),
        ("prompts:/p@live", time_ago(days=1), None, "alias_not_set"),
        ("prompts:/p@live", None, None, "alias_not_set"),
        ("prompts:/p/002", None, 2, "resolved"),
        ("prompts:/p/9", NOW, None, "unknown_version"),
        *(
            (uri, NOW, None, "invalid_uri")
            for uri in (
                "prompts:/p",
                "prompts:/p/1\n",
                "prompts:/a/p/1",
                "prompts:/p/" + "1" * 19,
            )
        ),
    ]
    tables.add(
        "service_replies",
        [
            {"reply_id": n, "prompt_uri": case[0], "extracted_at": case[1]}
            for n, case in enumerate(cases)
        ],
    )
    actual = rows(
        queries.resolve_prompt_uris(spark, tables.folder),
        "reply_id",
        "prompt_version",
        "status",
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_list_prompt_versions_filters_by_namespace(spark, tables):
    register_prompts(
        tables,
        {
            name: {"staging": 1, "dev": 1}
            for name in ("main.a_b.p", "main.axb.p", "main.a_b.p.q")
        },
    )
    versions_df = queries.list_prompt_versions(spark, tables.folder, "main.a_b")
    assert rows(versions_df, "schema_name", "prompt_name", "aliases") == [
        ("a_b", "main.a_b.p", ["dev", "staging"])
    ]


def test_review_has_one_minute_grace_period_after_alias_move(spark, tables):
    register_prompts(
        tables, {name: {"production": 1} for name in ("in time", "too late", "blocked")}
    )
    reviews = [
        ("in time", "PROMOTE", 60),
        ("too late", "PROMOTE", 61),
        ("blocked", "BLOCK", -5),
        ("blocked", "BLOCK", 61),
    ]
    tables.add(
        "prompt_cicd_audit",
        [
            {
                "prompt_name": name,
                "staging_version": 1,
                "decision": decision,
                "decided_at": time_ago(seconds=-delay),
            }
            for name, decision, delay in reviews
        ],
    )
    actual = rows(
        queries.unapproved_production_moves(spark, tables.folder),
        "prompt_name",
        "last_blocked_at",
        "finding",
    )
    assert actual == [
        ("blocked", time_ago(seconds=5), "blocked"),
        ("too late", None, "not_reviewed"),
    ]
