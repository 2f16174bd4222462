"""Parsing of the curated expected facts for test documents.

A fact has the form '<label> is <value>' or '<label> are <value>', with alternative values separated by 'or'.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    lower,
    replace,
    split,
    transform,
    trim,
)

from folioguard.functions.columns import let, lookup, named_struct

# Maps alternative fact labels to canonical field names.
FACT_SYNONYMS = {
    "publication_date": "doc_date",
    "trade_date": "doc_date",
    "fund_manager": "management_company",
    "country_of_registration": "jurisdiction",
}


def claims(facts: Column) -> Column:
    """Parse each fact into a struct of ``fact``, field ``key`` and accepted ``values`` (null without 'is' or 'are')."""

    def parse_fact(fact: Column) -> Column:
        def build_claim(parts: Column) -> Column:
            label = replace(lower(parts[0]), lit(" "), lit("_"))
            values = transform(split(get(parts, 1), " or "), comparable)
            return named_struct(
                fact=fact,
                key=coalesce(lookup(FACT_SYNONYMS, label), label),
                values=values,
            )

        return let(split(fact, " (?:is|are) ", 2), build_claim)

    return transform(coalesce(facts, array()), parse_fact)


def comparable(value: Column) -> Column:
    """Normalize a value for comparison with a fact by trimming spaces and lowercasing."""
    return lower(trim(value))
