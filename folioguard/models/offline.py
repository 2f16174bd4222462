"""Stubs for hosted models, used to run a job end to end without an endpoint.

Each can be used as the ``call`` of a ``Model``. They are deterministic and do not reflect a real model's quality.
"""

import hashlib
import json
import re

from folioguard.functions.fields import GOLD_FIELDS
from folioguard.functions.verdicts import CORRECTNESS, GUIDELINES

MAX_DIGEST_INPUT = 1000


def digest_model(
    prompt: str, max_input: int | None = MAX_DIGEST_INPUT, **settings
) -> str:
    """Return the prompt's length and SHA-256 as an integrity check. Reject prompts longer than ``max_input``."""
    if max_input is not None and len(prompt) > max_input:
        raise ValueError("input too long")
    return f'{{"chars":{len(prompt)},"digest":"{hashlib.sha256(prompt.encode()).hexdigest()}"}}'


def echo_model(prompt: str, **settings) -> str:
    """Return a default gold entity as JSON, with each ``Some Label: value`` prompt line stored under ``some_label``."""
    defaults = dict.fromkeys(GOLD_FIELDS) | {"doc_type": "Other"}
    fields = re.findall(r"(?m)^([A-Za-z ]+): (.*)$", prompt)
    return json.dumps(
        defaults
        | {label.lower().replace(" ", "_"): value.strip() for label, value in fields}
    )


def digest_judge(prompt: str, **settings) -> str:
    """Derive each scorer's verdict from one hex digit of the prompt's SHA-256: "no" for 0 or 1, otherwise "yes"."""
    response = {}
    for scorer, digit in zip(
        (CORRECTNESS, GUIDELINES),
        hashlib.sha256(prompt.encode()).hexdigest(),
        strict=False,
    ):
        response |= {
            scorer: "no" if digit in "01" else "yes",
            f"{scorer}_rationale": f"The case's digit is {digit}.",
        }
    return json.dumps(response)
