"""Format conversations for training using a declarative chat template.

A template is a finite-state machine whose state is the previous turn's role. Each turn is one
transition: it is validated against the allowed next roles and emits three segments (opening,
text, closing), each with its own loss flag. Everything runs as column expressions on one row per
turn, so conversations can be any length.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.operators.ordered import with_last_before, with_position
from wattyard.operators.skew import join_lookup, split_hot_keys

# Maximum number of turns collected into a single task or row.
MAX_TURNS = 1000


@dataclass(frozen=True)
class Role:
    """A role's delimiters, loss mask settings and allowed transitions."""

    opening: str
    closing: str
    followed_by: Sequence[str] = ()
    may_start: bool = False
    may_end: bool = False
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat format, defined by its ``roles`` and control tokens (``controls``).

    Within a text, the ``escape`` character is doubled, and inserted after the first character of
    every control token. Escaped text therefore contains no control tokens, and escaping is
    reversible. ``stranger`` holds the delimiters for unknown roles: the role name goes between the
    first two, and the text before the third.
    """

    roles: Mapping[str, Role]
    controls: Sequence[str]
    stranger: tuple[str, str, str]
    begin: str = ""
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "controls need two characters, none of them the one escape character"
            )
        openings = [role.opening for role in self.roles.values()]
        tags = [
            *filter(None, openings),
            *self.stranger,
            *(r.closing for r in self.roles.values()),
        ]
        if not all(any(control in tag for control in self.controls) for tag in tags):
            raise ValueError(
                "openings and closings must hold a control, or texts could fake them"
            )
        if len(set(openings)) < len(openings):
            raise ValueError("roles need different openings")

    def escaped(self, text: Column) -> Column:
        pattern = "|".join(map(_escape_regex, [self.escape, *self.controls]))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        escape = _escape_regex(self.escape)
        return F.regexp_replace(text, f"{escape}({escape}?)", "$1")


INSTRUCT_TEMPLATE = Template(
    roles={
        "system": Role("[SYSTEM] ", " [/SYSTEM]", ["user"], may_start=True),
        "user": Role("[INST] ", " [/INST]", ["assistant"], may_start=True),
        "assistant": Role("", "</s>", ["user", "tool"], may_end=True, learn_text=True),
        "tool": Role("[TOOL] ", " [/TOOL]", ["assistant", "tool"]),
    },
    controls="<s> </s> [SYSTEM] [/SYSTEM] [INST] [/INST] [TOOL] [/TOOL] [AS] [SAY] [/SAY]".split(),
    stranger=("[AS]", "[SAY] ", " [/SAY]"),
    begin="<s>",
)


def format_turns(
    turns: DataFrame, template: Template = INSTRUCT_TEMPLATE, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Format each turn as ``conv_id``, zero-based ``position``, ``segments`` and ``violation``.

    Each segment has a ``text`` and a ``loss`` flag.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are
    not deduplicated. They are ordered by ``turn`` (nulls last), then role, then text. A null role
    or text is treated as empty, and rows with a null id form one conversation. Texts are never
    truncated, and empty input produces empty output.

    Invalid conversations are formatted too. ``violation`` is the first of ``unknown_role``,
    ``bad_start``, ``out_of_turn`` and ``unfinished`` that applies, or null.
    """
    role = F.col("role")
    previous_role = F.col("previous")
    prefix, separator, suffix = map(F.lit, template.stranger)
    fallback_role = Role(F.concat(prefix, template.escaped(role), separator), suffix)

    def get_role_field(role_col: Column, field: str) -> Column:
        def to_column(spec: Role) -> Column:
            value = getattr(spec, field)
            return role.isin(*value) if field == "followed_by" else F.lit(value)

        cases = (
            F.when(role_col == name, to_column(spec))
            for name, spec in template.roles.items()
        )
        return F.coalesce(*cases, to_column(fallback_role))

    is_first = F.col("position") == 0
    violation = (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(is_first & ~get_role_field(role, "may_start"), "bad_start")
        .when(~is_first & ~get_role_field(previous_role, "followed_by"), "out_of_turn")
        .when(F.col("is_last") & ~get_role_field(role, "may_end"), "unfinished")
    )
    bos_token = F.when(is_first, template.begin).otherwise("")
    parts = [
        (F.concat(bos_token, get_role_field(role, "opening")), F.lit(False)),
        (template.escaped(F.col("text")), get_role_field(role, "learn_text")),
        (get_role_field(role, "closing"), get_role_field(role, "learn_closing")),
    ]
    segments = F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )
    return _with_turn_order(turns, max_turns).select(
        "conv_id", "position", segments.alias("segments"), violation.alias("violation")
    )


def assemble_conversations(
    formatted: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Return one row per conversation with its ``text``, ``segments`` and first ``violation``.

    Conversations longer than ``max_turns`` are split across rows, numbered by ``part`` from 0.
    """
    turns = F.sort_array(F.collect_list(F.struct("position", "segments", "violation")))
    part = F.floor(F.col("position") / max_turns).alias("part")
    grouped = formatted.groupBy("conv_id", part).agg(turns.alias("turns"))
    segments = F.flatten("turns.segments")
    return grouped.select(
        "conv_id",
        "part",
        F.array_join(segments["text"], "").alias("text"),
        segments.alias("segments"),
        F.get(F.array_compact("turns.violation"), 0).alias("violation"),
    )


def parse_turns(text: Column, template: Template = INSTRUCT_TEMPLATE) -> Column:
    """Parse the ``role`` and ``text`` of each turn from the formatted text alone."""
    prefix, separator, suffix = map(_escape_regex, template.stranger)
    role_patterns = {
        name: f"{_escape_regex(role.opening)}()(.*?){_escape_regex(role.closing)}"
        for name, role in template.roles.items()
    }
    # Try the longest opening first, then the unknown-role pattern, then any role with no opening.
    names = sorted(role_patterns, key=lambda name: -len(template.roles[name].opening))
    names.insert(sum(bool(template.roles[name].opening) for name in names), None)
    role_patterns[None] = f"{prefix}(.*?){separator}(.*?){suffix}"

    def parse_turn(turn: Column) -> Column:
        def match_role(name: str | None) -> Column:
            pattern = rf"(?s)\A{role_patterns[name]}\z"
            label, body = (
                template.unescaped(F.regexp_extract(turn, pattern, n)) for n in (1, 2)
            )
            role = label if name is None else F.lit(name)
            return F.when(
                turn.rlike(pattern), F.struct(role.alias("role"), body.alias("text"))
            )

        return F.coalesce(*map(match_role, names))

    turn_pattern = "|".join(role_patterns[name] for name in names)
    pattern = rf"(?s)\G(?:\A{_escape_regex(template.begin)})?({turn_pattern})"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), parse_turn)


def extract_loss_text(
    segments: Column, template: Template = INSTRUCT_TEMPLATE
) -> Column:
    """Unescape and concatenate the text of all segments included in the loss."""
    targets = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(targets["text"], lambda text: template.unescaped(text)), ""
    )


def _with_turn_order(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``position``, the ``previous`` role and ``is_last``, chunking long conversations."""
    keyed_turns = turns.select(
        "conv_id",
        F.struct("conv_id").alias("key"),
        F.struct(F.isnull("turn").alias("is_null"), "turn").alias("place"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    order_cols = ["place", "role", "text"]
    regular, skewed = split_hot_keys(keyed_turns, "key", "place", max_turns)
    window = Window.partitionBy("conv_id").orderBy(*order_cols)
    window_cols = {
        "position": F.row_number().over(window).cast("bigint") - 1,
        "previous": F.lag("role").over(window),
        "is_last": F.lead("role").over(window).isNull(),
    }
    if skewed is None:
        return regular.withColumns(window_cols)
    turn_counts = skewed.groupBy("key").count()
    numbered = with_position(skewed, ["key"], order_cols, "position")
    lagged = with_last_before(
        numbered, ["key"], ["position"], F.col("role"), "previous"
    )
    is_last = F.col("position") + 1 == F.col("count")
    flagged = join_lookup(lagged, turn_counts, "key").withColumn("is_last", is_last)
    return regular.withColumns(window_cols).unionByName(flagged.drop("count"))


def _escape_regex(literal: str) -> str:
    """Return a regular expression that matches exactly ``literal``."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
