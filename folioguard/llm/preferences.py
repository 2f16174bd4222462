"""Format chosen/rejected conversation pairs for preference training, using only DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    length,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from folioguard.functions.columns import let, named_struct

SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters used to render a turn, and the role the model is trained on."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of the rendered text: the trained role's messages and end-of-turn markers."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))

            def update_state(end: Column) -> Column:
                appended = array_append(
                    acc["spans"], named_struct(start=start, end=end)
                )
                spans = when(turn["role"] == self.trained_role, appended).otherwise(
                    acc["spans"]
                )
                return named_struct(length=end, spans=spans)

            return let(start + length(self._body(turn)), update_state)

        initial_state = named_struct(length=lit(0), spans=array().cast(_SPANS_TYPE))
        return aggregate(turns, initial_state, add_turn, lambda acc: acc["spans"])

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.end_of_turn))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render each pair's common prefix as the prompt, and the remaining turns of each side as its completion.

    ``turns`` has one row per ``pair_id``, ``side`` ("chosen" or "rejected") and ``turn`` number, with ``role`` and
    ``text``. Returns ``pair_id``, ``part``, ``prompt``, ``chosen`` and ``rejected``, each text's turn count, and the
    loss masks ``chosen_mask`` and ``rejected_mask``, as spans of the completion (``start``, ``end``; zero-based code
    point offsets). The prompt does not contribute to the loss.

    Each row covers ``part_turns`` turn numbers, so most pairs produce a single row, part 0. Very long pairs span
    multiple rows, whose texts should be concatenated in ``part`` order.

    A null role defaults to "unknown", a null text to empty and a null turn number to 0. Rows are deduplicated. Distinct
    messages with the same turn number are all kept, ordered by role and text. Identical conversations have empty
    completions, and a pair with only one side has an empty prompt. A null ``pair_id`` is treated as an ordinary key.
    Rows with any other side are ignored, as are other columns.
    """
    turn_no = zeroifnull(col("turn").cast("long"))
    message = named_struct(
        turn=turn_no,
        role=coalesce("role", lit("unknown")),
        text=coalesce("text", lit("")),
    )
    part = floor(turn_no / part_turns).alias("part")
    messages = turns.where(col("side").isin(*SIDES)).select(
        "pair_id", part, "side", message.alias("message")
    )

    # Union the divergence turns with the messages instead of joining, so the texts are shuffled only once.
    conversations = (
        collect_set(when(col("side") == side, col("message"))) for side in SIDES
    )
    pairs = messages.unionByName(
        _find_divergence_turns(messages), allowMissingColumns=True
    ).groupBy("pair_id", "part")
    pairs = pairs.agg(F.max("fork"), *map(sort_array, conversations)).toDF(
        "pair_id", "part", "fork", *SIDES
    )

    divergence_turn = col("fork")
    segments = {
        "prompt": F.filter(
            "chosen",
            lambda turn: divergence_turn.isNull() | (turn["turn"] < divergence_turn),
        )
    }
    segments |= {
        side: F.filter(side, lambda turn: turn["turn"] >= divergence_turn)
        for side in SIDES
    }
    return pairs.withColumns(segments).select(
        "pair_id",
        "part",
        *(template.render(col(name)).alias(name) for name in segments),
        *(size(name).alias(f"{name}_turns") for name in segments),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in SIDES),
    )


def _find_divergence_turns(messages: DataFrame) -> DataFrame:
    """For each part of a pair, return the pair's first turn with a one-sided message. Shuffles hashes, not texts."""
    digest = xxhash64("message.role", "message.text")
    is_one_sided = count_if(col("side") == SIDES[0]).isin(lit(0), count("*"))
    flagged = messages.groupBy("pair_id", "part", "message.turn", digest).agg(
        is_one_sided.alias("is_one_sided")
    )
    parts = flagged.groupBy("pair_id", "part").agg(
        F.min(when(col("is_one_sided"), col("turn"))).alias("fork")
    )
    return parts.withColumn("fork", F.min("fork").over(Window.partitionBy("pair_id")))
