"""Repair conversations to a valid role sequence at minimum cost, and render them with a chat template.

Long conversations are split into parts. Each part computes its minimum cost between every pair of states in the
:mod:`~threadmill.llm.role_automaton`. A second, much smaller dynamic program over those costs selects the boundary
states, and the parts are then repaired independently. No task has to hold a whole long conversation, and the repair
is still globally optimal. Only roles are sent to Python; Spark merges and renders the texts.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from threadmill.limits import require_positive
from threadmill.llm.role_automaton import (
    ASSISTANT,
    START,
    SYSTEM,
    USER,
    RepairCosts,
    RoleRepairer,
)
from threadmill.operators.scaling import join_lookup, add_prefix_sums
from threadmill.sources.folders import materialize

TURNS_PER_PART = 4096
MERGE_SEPARATOR = "\n\n"

# ChatML message delimiters.
OPENING = "<|im_start|>%s\n"
CLOSING = "<|im_end|>\n"

# Other names that chat logs use for the three roles.
ROLE_ALIASES = {SYSTEM: ("developer",), USER: ("human",), ASSISTANT: ("bot", "model")}

_METRIC_COLUMNS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
_TRANSITIONS_SCHEMA = "array<struct<old string, new string, cost long>>"
_BOUNDARIES_SCHEMA = "array<struct<part long, entry string, last string>>"
_RUNS_SCHEMA = f"array<struct<role string, first int, continues boolean, {' long, '.join(_METRIC_COLUMNS)} long>>"


def _apply_memoized(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``func`` once per distinct input in each batch, since most chats share a few role sequences."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def memoized_udf(args: pa.Array) -> pa.Array:
        rows = args.to_pylist()
        indices = (
            pa.array(map(repr, rows), pa.large_string()).dictionary_encode().indices
        )
        distinct_rows = dict(zip(indices.to_pylist(), rows))
        return pa.array(
            [func(*row.values()) for row in distinct_rows.values()], arrow_type
        ).take(indices)

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for every reference to its result.
    return memoized_udf.asNondeterministic()(F.struct(*columns))


def _parts(turns: DataFrame) -> DataFrame:
    role_name = F.lower(F.trim(F.col("role").cast("string")))
    role = F.coalesce(
        *(
            F.when(role_name.isin(name, *aliases), name)
            for name, aliases in ROLE_ALIASES.items()
        )
    )
    turn = F.struct(
        "turn", role.alias("role"), F.expr("coalesce(string(text), '') as text")
    )
    return turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(turn)).alias("turns")
    )


def _repair_parts(parts: DataFrame, repairer: RoleRepairer) -> DataFrame:
    """Repair each part into ``runs``: its full or partial messages, with their content and repair metrics."""

    def with_content(run: Column) -> Column:
        texts = F.slice("turns.text", run.first + 1, run.n_turns.cast("int"))
        return run.withField("content", F.array_join(texts, MERGE_SEPARATOR))

    runs_df = parts.withColumn(
        "runs",
        _apply_memoized(repairer.repair, _RUNS_SCHEMA, "turns.role", "entry", "last"),
    )
    return runs_df.select(
        "conv_id", "part", "entry", F.transform("runs", with_content).alias("runs")
    )


def _split_and_repair(
    turns: DataFrame, repairer: RoleRepairer, part_turns: int
) -> DataFrame:
    numbered = turns.withColumn("number", F.coalesce("turn", F.lit(-(2**63))))
    join_keys = ["conv_id", "number"]
    positions = add_prefix_sums(
        numbered.select(join_keys).distinct(),
        ["conv_id"],
        "number",
        {"place": F.lit(1)},
        part_turns,
    )
    parts = materialize(
        _parts(
            join_lookup(numbered, positions, join_keys).withColumn(
                "part", F.expr(f"place div {part_turns}")
            )
        )
    )
    boundary_states = (
        parts.withColumn(
            "crossings",
            _apply_memoized(repairer.crossings, _TRANSITIONS_SCHEMA, "turns.role"),
        )
        .groupBy("conv_id")
        .agg(F.expr("sort_array(collect_list(struct(part, crossings))) as summaries"))
        .withColumn(
            "cuts", _apply_memoized(repairer.cuts, _BOUNDARIES_SCHEMA, "summaries")
        )
        .select("conv_id", F.inline("cuts"))
    )
    return materialize(
        _repair_parts(
            join_lookup(parts, boundary_states, ["conv_id", "part"]), repairer
        )
    )


def _align_parts_to_exchanges(parts: DataFrame) -> DataFrame:
    """Reassign the runs before each part's first new exchange to the part where their own exchange started."""
    follows_assistant = f"coalesce(get(runs, place - 1).role, entry) = '{ASSISTANT}'"
    exchange_starts = f"transform(runs, (run, place) -> part = 0 or run.role = '{USER}' and {follows_assistant})"
    with_lead = parts.withColumn(
        "lead",
        F.expr(f"int(array_position(array_append({exchange_starts}, true), true) - 1)"),
    )
    window = "partition by conv_id order by part rows between unbounded preceding and 1 preceding"
    target_parts = with_lead.selectExpr(
        "conv_id",
        "part",
        f"max(if(lead < size(runs), part, null)) over ({window}) as home",
    )
    segments = "(home as owner, slice(runs, 1, lead) as own), (part as owner, slice(runs, lead + 1, size(runs)) as own)"
    return (
        join_lookup(with_lead, target_parts, ["conv_id", "part"])
        .selectExpr("conv_id", "part", f"inline(array({segments}))")
        .where("size(own) > 0")
        .groupBy("conv_id", "owner")
        .agg(F.expr("flatten(sort_array(collect_list(struct(part, own))).own) as runs"))
        .withColumnRenamed("owner", "part")
    )


def _assemble_chats(runs_df: DataFrame) -> DataFrame:
    starts = "filter(sequence(1, size(runs) + 1), place -> not get(runs, place - 1).continues <=> true) as starts"
    content = f"array_join(slice(runs, start, starts[n + 1] - start).content, '{MERGE_SEPARATOR}')"
    message = f"(start, n) -> (runs[start - 1].role as role, {content} as content)"
    return runs_df.selectExpr("*", starts).selectExpr(
        "conv_id",
        "part",
        f"transform(slice(starts, 1, size(starts) - 1), {message}) as messages",
        *(
            f"aggregate(runs.{name}, 0L, (total, own) -> total + own) as {name}"
            for name in _METRIC_COLUMNS
        ),
    )


def repair_roles(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into one valid chat per row.

    Each row has ``messages`` (``role``, ``content``), ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and
    ``cost``. Text is never dropped or truncated: merged turns are joined by a blank line. A conversation with up to
    ``part_turns`` turns produces one row with ``part`` 0, regardless of turn numbering. Longer ones are split about
    every ``part_turns`` turns, only after an assistant message. Ordered by ``part``, their rows form the minimum-cost
    repair of the whole conversation.

    Input rows are deduplicated. Null turn numbers sort first, and ties are broken by role and text. Null text
    is treated as empty, null or unknown roles are assigned a role, and turns with a null ``conv_id`` form one
    conversation. Ties between equal-cost repairs are broken deterministically. Other columns are ignored,
    and empty input returns no rows.
    """
    require_positive(part_turns=part_turns)
    repairer = RoleRepairer(costs)
    turns = turns.select("conv_id", "turn", "role", "text")
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .drop("count")
    )

    def repair_unsplit(short_convs: DataFrame) -> DataFrame:
        boundary_exprs = (f"'{START}' as entry", "string(null) as last")
        parts = _parts(short_convs.selectExpr("*", "0L as part")).selectExpr(
            "*", *boundary_exprs
        )
        return _assemble_chats(_repair_parts(parts, repairer))

    if long_conv_ids.isEmpty():
        return repair_unsplit(turns)
    repaired_parts = _split_and_repair(
        join_lookup(turns, long_conv_ids, ["conv_id"], "left_semi"),
        repairer,
        part_turns,
    )
    return repair_unsplit(
        join_lookup(turns, long_conv_ids, ["conv_id"], "left_anti")
    ).union(_assemble_chats(_align_parts_to_exchanges(repaired_parts)))


def render_chats(
    chats: DataFrame,
    opening: str = OPENING,
    closing: str = CLOSING,
    delimiters: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``text`` by wrapping each repaired message in ``opening`` (where ``%s`` is the role) and ``closing``.

    To prevent turn injection, any ``delimiters`` in the content (by default, the opening and closing tokens) have
    their first character escaped as a character reference such as ``&#60;``. ``n_escaped`` counts the escapes.
    """
    delimiters = list(
        filter(
            None,
            (
                [opening.partition("%s")[0].strip(), closing.strip()]
                if delimiters is None
                else delimiters
            ),
        )
    )
    escapes = {
        f"{re.escape(delim[0])}(?={re.escape(delim[1:])})": f"&#{ord(delim[0])};"
        for delim in delimiters
    }

    def render_message(message: Column) -> Column:
        content = reduce(
            lambda text, escape: F.regexp_replace(text, *escape),
            escapes.items(),
            message.content,
        )
        return F.concat(F.format_string(opening, message.role), content, F.lit(closing))

    def count_escapes(acc: Column, message: Column) -> Column:
        return acc + F.regexp_count(message.content, F.lit("|".join(escapes) or "(?!)"))

    text = F.array_join(F.transform("messages", render_message), "")
    return chats.withColumns(
        {
            "text": text,
            "n_escaped": F.aggregate("messages", F.lit(0).cast("long"), count_escapes),
        }
    )
