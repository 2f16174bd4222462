"""Column masks and the jurisdiction filter, each defined once for both DataFrames and SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from folioguard.functions.columns import quoted, sql_text

ALLOWED_JURISDICTIONS = ("UK", "EU")


@dataclass(frozen=True)
class PolicyFunction:
    """A SQL expression over one text value, which ``body`` calls ``{value}``.

    It stays a native expression, so a filter made of it reaches the scan.
    """

    name: str
    body: str
    returns: str = "STRING"

    def __call__(self, column: str) -> Column:
        """The function applied to a top-level column."""
        return expr(self.sql(quoted(column)))

    def sql(self, argument: str) -> str:
        """The function applied to a SQL expression."""
        return self.body.replace("{value}", argument)

    def definition(self, schema: str | None = None) -> str:
        """The statement that makes the function callable from SQL, in a schema or for this session."""
        kind = (
            f"FUNCTION {schema}.{self.name}"
            if schema
            else f"TEMPORARY FUNCTION {self.name}"
        )
        return f"CREATE OR REPLACE {kind}(value STRING) RETURNS {self.returns} RETURN {self.sql('value')}"


def jurisdiction_filter(
    allowed: Sequence[str] = ALLOWED_JURISDICTIONS,
) -> PolicyFunction:
    """A row filter that keeps exactly the listed jurisdictions; null is hidden."""
    codes = ", ".join(map(sql_text, allowed))
    return PolicyFunction(
        "filter_jurisdiction",
        f"{{value}} IN ({codes})" if codes else "false",
        "BOOLEAN",
    )


# What each mask keeps of a value, and the fixed text that stands for the rest.
mask_email = PolicyFunction(
    "mask_email", "left({value}, 1) || '***@***.' || substring_index({value}, '.', -1)"
)
mask_phone = PolicyFunction("mask_phone", "left({value}, 4) || '-**-****-****'")
mask_reference = PolicyFunction("mask_reference", "left({value}, 3) || '***-****-***'")


def strict_mask(mask: PolicyFunction, expected_form: str) -> PolicyFunction:
    """A stricter mask, which shows nothing of a value that lacks the form the mask was made for."""
    fits = rf"{{value}} RLIKE r'\A(?:{expected_form})\z'"
    return PolicyFunction(
        f"{mask.name}_strict", f"CASE WHEN NOT {fits} THEN '***' ELSE {mask.body} END"
    )


mask_email_strict = strict_mask(mask_email, r"[^@\s]+@[^@\s]+\.[A-Za-z]+")
mask_phone_strict = strict_mask(mask_phone, "(?s).{8,}")
mask_reference_strict = strict_mask(mask_reference, "(?s).{6,}")
