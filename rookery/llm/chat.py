"""Format conversations for fine-tuning using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
under a single pair of markers, and the results are concatenated::

    <s>[SYS]Be brief.[/SYS][INST]Hello[MORE]Anyone?[/INST][REPLY]Yes.</s>

Control strings in the text are escaped with a backslash after their first character, and literal
backslashes are doubled. This prevents text from opening or closing a turn, and lets
``parse_turns`` restore every row exactly.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.expressions import let, or_empty

TURNS_PER_SEGMENT = 1024

_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class Template:
    """The control strings of a chat format, and the roles whose texts a model is to learn.

    ``markers`` open and close the turns of known roles. Any other role is spelt out, between the
    first two of ``other_role``. ``joiner`` stands between merged turns. With ``learn_closer``, the
    loss mask also covers the marker that ends a learned turn, which teaches a model to stop.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    joiner: str = "[MORE]"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closer: bool = False

    def __post_init__(self):
        controls = self.controls
        if len(set(controls)) < len(controls) or any(
            len(c) < 2 or "\\" in c for c in controls
        ):
            raise ValueError(
                "control strings must differ, have two characters and no backslash"
            )
        for first, second in product(controls, repeat=2):
            suffixes = (first[i:] for i in range(int(first == second), len(first)))
            if any(
                second.startswith(suffix) or suffix.startswith(second)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the control strings {first} and {second} can overlap"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings used by the template."""
        return [
            self.begin,
            *chain(*self.markers.values()),
            *self.other_role,
            self.joiner,
        ]


def get_segment_id(turn: Column, turns_per_segment: int = TURNS_PER_SEGMENT) -> Column:
    """Return the segment id for a turn number, or null if the turn number is null."""
    return F.floor(turn / turns_per_segment)


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training samples.

    The result has ``conv_id``, ``segment``, the ``formatted`` text and its ``loss_mask``, an array
    of zero-based ``[start, end)`` code point spans. Conversations are split into segments of
    ``turns_per_segment`` turn numbers, so that very long ones are spread across tasks.

    Null texts and roles are treated as empty strings, and rows with a null ``conv_id`` form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Rows with
    a null turn number form a null segment, which should be ordered last.
    """
    turn = F.struct(
        "turn", or_empty("role").alias("role"), or_empty("text").alias("text")
    )
    segment = get_segment_id(F.col("turn"), turns_per_segment).alias("segment")
    grouped = turns.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    runs = F.transform(
        _merge_consecutive_turns(F.col("turns")), lambda run: _pieces(run, template)
    )
    fragments = F.array_prepend(F.flatten(runs), _make_fragment(F.lit(template.begin)))
    return grouped.withColumn("pieces", fragments).select(
        "conv_id",
        "segment",
        F.array_join("pieces.text", "").alias("formatted"),
        _build_loss_spans(F.col("pieces")).alias("loss_mask"),
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """Parse formatted text back into an ordered array of ``role`` and ``text`` structs."""
    name_opener, name_closer, other_closer = template.other_role
    closers = [other_closer, *(closer for _, closer in template.markers.values())]
    header_delimiters = [
        name_closer,
        *(opener for opener, _ in template.markers.values()),
    ]

    def parse_run(run: Column) -> Column:
        name = F.substr(
            F.substring_index(run, name_closer, 1), F.lit(len(name_opener) + 1)
        )
        role_cases = [
            F.when(run.startswith(m[0]), role) for role, m in template.markers.items()
        ]
        role = F.coalesce(*role_cases, _unescape(name)).alias("role")
        body = F.split(run, _regex_alternation(header_delimiters), 2)[1]
        texts = F.split(body, _regex_alternation([template.joiner]))
        return F.transform(
            texts, lambda text: F.struct(role, _unescape(text).alias("text"))
        )

    runs = F.split(
        F.substr(formatted, F.lit(len(template.begin) + 1)), _regex_alternation(closers)
    )
    return F.flatten(F.transform(F.array_remove(runs, ""), parse_run))


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and joined without a separator."""

    def extract_spans(text: Column) -> Column:
        return F.transform(
            loss_mask, lambda s: text.substr(s["start"] + 1, s["end"] - s["start"])
        )

    return _unescape(F.array_join(let(formatted, extract_spans), ""))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into runs of consecutive ``texts`` with the same ``role``."""

    def merge_turn(runs: Column, turn: Column) -> Column:
        def make_run(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last = F.try_element_at(runs, F.lit(-1))
        merged = make_run(F.array_append(last["texts"], turn["text"]))
        return F.when(
            last["role"] == turn["role"],
            F.array_append(F.slice(runs, 1, F.size(runs) - 1), merged),
        ).otherwise(F.array_append(runs, make_run(F.array(turn["text"]))))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_turn,
    )


def _make_fragment(text: Column, in_loss_mask: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(in_loss_mask).alias("learned"))


def _pieces(run: Column, template: Template) -> Column:
    """Render a run of turns as an array of marker and escaped text fragments."""

    def get_marker(index: int, default: Column) -> Column:
        role_cases = [
            F.when(run["role"] == role, m[index])
            for role, m in template.markers.items()
        ]
        return F.coalesce(*role_cases, default)

    name_opener, name_closer, other_closer = map(F.lit, template.other_role)
    opener = get_marker(
        0, F.concat(name_opener, _escape(run["role"], template), name_closer)
    )
    in_loss_mask = run["role"].isin(*template.learned_roles)

    def render_turn(text: Column, index: Column) -> Column:
        prefix = F.when(index == 0, opener).otherwise(template.joiner)
        return F.array(
            _make_fragment(prefix),
            _make_fragment(_escape(text, template), in_loss_mask),
        )

    closer = _make_fragment(
        get_marker(1, other_closer), in_loss_mask & template.learn_closer
    )
    return F.array_append(F.flatten(F.transform(run["texts"], render_turn)), closer)


def _build_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        end = acc["at"] + F.length(fragment["text"])
        span = F.struct(acc["at"].alias("start"), end.alias("end"))
        spans = F.when(fragment["learned"], F.array_append(acc["spans"], span))
        return F.struct(end.alias("at"), spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(fragments, initial, accumulate_spans, lambda acc: acc["spans"])


def _escape(text: Column, template: Template) -> Column:
    replacements = [
        ("\\", "\\\\"),
        *((c, f"{c[0]}\\{c[1:]}") for c in template.controls),
    ]
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))
