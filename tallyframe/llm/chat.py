"""Chat formatting with tool calls: link results to calls, check arguments, write canonical JSON.

Calls and results meet in a hash join on conversation and call id. Every step of a conversation gets
a place that respects its dependencies: a message, then the calls it makes, then their results in the
order of the calls, wherever those arrived. A call may use the result of another one: wherever its
arguments hold `{"$result": "id"}`, that result stands in. Only calls of the same turn can then be out of
order, as a result of a later turn cannot be known yet; so each turn's calls are sorted topologically
by themselves, and a conversation that holds much of the table is never gathered in one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALLS = "array<struct<id:string,name:string,arguments:string>>"
ORDER = ("conv_id", "at_turn", "round", "stage", "at_call", "turn")
RESULT = "$result"
# A use of a result in JSON text. Inside a JSON string the quotes would be escaped, so only real uses match.
USE = r'\{\s*"\$result"\s*:\s*"([^"\\]*)"\s*\}'

KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def writable(text: str) -> str:
    """The text with halves of surrogate pairs, which no UTF-8 text can hold, as JSON escapes."""
    return text.encode("utf-8", "backslashreplace").decode("utf-8")


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, the same for equal values."""
    return writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def fits(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value == int(value))
    return isinstance(value, KINDS[kind])


def call_rounds(ids: Sequence[str | None], uses: Sequence[Sequence[str]]) -> list[int]:
    """The round in which each call of a turn can run: one after the last round whose results it uses.

    The number of calls, behind all others, for those that wait for a call that waits for itself. Ids of other turns set no order.
    """
    place: dict[str, int] = {}
    for i, own in enumerate(ids):
        if own is not None:
            place.setdefault(own, i)
    needs = [{place[u] for u in used if u in place} for used in uses]
    users: list[list[int]] = [[] for _ in ids]
    for i, own in enumerate(needs):
        for j in own:
            users[j].append(i)
    waits, rounds = [len(own) for own in needs], [0] * len(needs)
    ready = [i for i, n in enumerate(waits) if not n]
    for i in ready:  # grows while it is read
        for j in users[i]:
            rounds[j] = max(rounds[j], rounds[i] + 1)
            waits[j] -= 1
            if not waits[j]:
                ready.append(j)
    return [len(ids) if n else r for n, r in zip(waits, rounds)]


def faults(value: object, schema: dict, path: str = "arguments") -> list[str]:
    """Where a value breaks a schema; knows type, enum, required, properties, additionalProperties, items, minimum, maximum.

    The use of another call's result fits any schema, as its value is not known yet.
    """
    if isinstance(value, dict) and value.keys() == {RESULT} and isinstance(value[RESULT], str):
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(fits(value, k) for k in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        found.append(f"{path}: not allowed")
    if fits(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, own in value.items():
            if name in known:
                found += faults(own, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [f for i, own in enumerate(value) for f in faults(own, schema["items"], f"{path}[{i}]")]
    return found


class TooLarge(ValueError):
    """A number that a double cannot hold."""


def _parse(text: str) -> object:
    def reject(constant: str) -> None:
        raise ValueError(constant)

    def finite(number: str) -> float:
        value = float(number)
        if math.isinf(value):
            raise TooLarge(number)
        return value

    def whole(number: str) -> int:
        finite(number)
        return int(number)

    return json.loads(text, parse_constant=reject, parse_float=finite, parse_int=whole)


def format_step(row: dict, schemas: dict[str, dict]) -> tuple[str, list[str]]:
    """The canonical JSON of one step, and what is wrong with it."""
    problems = []
    if row["stage"] == 0:
        return canonical({"role": row["role"], "content": row["text"]}), problems
    if row["stage"] == 2:
        problems += [] if row["linked"] else ["no call"]
        return canonical({"role": "tool", "call_id": row["call_id"], "name": row["name"], "content": row["text"]}), problems
    arguments: object = row["text"]
    try:
        arguments = _parse(row["text"] or "")
    except TooLarge:
        problems.append("arguments: number too large")
    except (ValueError, RecursionError):
        problems.append("arguments: not JSON")
    else:
        problems += faults(arguments, schemas[row["name"]]) if row["name"] in schemas else ["unknown tool"]
        if any("\ud800" <= c <= "\udfff" for c in json.dumps(arguments, ensure_ascii=False)):
            problems.append("arguments: half a surrogate pair")
    problems += [f"no earlier result of {used}" for used in row["unmet"] or []]
    problems += ["never ready"] if row["stuck"] else []
    problems += [] if row["linked"] else ["no result"]
    return canonical({"role": "call", "call_id": row["call_id"], "name": row["name"], "arguments": arguments}), problems


def format_conversations(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each message, call and result: the columns of ORDER, `step` (JSON) and `problems`.

    `turns` has conv_id, turn, role, text, tool_calls (CALLS, arguments as JSON text) and tool_call_id on
    the turns of role `tool`. Sorting by ORDER puts a conversation in sequence. A result without a call
    stays at its own turn; if calls share an id, the first one counts; repeated rows give repeated steps,
    and a null id links to nothing. `round` puts a call behind the results of its turn that it uses. Calls that wait for
    each other come last and are reported, as are uses of a result that no call up to that turn has. A message without text has null content. Arguments that are not JSON, or
    hold a number beyond the range of doubles, stay as text; half a surrogate pair is written as an escape.
    All three are reported as problems of the step.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role",
                         "text", F.col("tool_calls").cast(CALLS).alias("tool_calls"), "tool_call_id")
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    uses = F.transform("tool_calls", lambda c: F.array_distinct(F.coalesce(
        F.regexp_extract_all(c["arguments"], F.lit(USE), F.lit(1)), F.array().cast("array<string>"))))

    @F.pandas_udf("array<int>")
    def rounds(ids: pd.Series, used: pd.Series) -> pd.Series:
        return pd.Series([call_rounds(*own) for own in zip(ids, used)], dtype=object)

    making = turns.where(~is_result & (F.size("tool_calls") > 0)).withColumn("uses", uses)
    calls = (making.withColumn("rounds", rounds(F.col("tool_calls.id"), F.col("uses")))
             .select("conv_id", "turn", "tool_calls", F.posexplode(F.arrays_zip("tool_calls", "uses", "rounds")).alias("at_call", "c"))
             .select("conv_id", "turn", "at_call", F.col("c.tool_calls.id").alias("call_id"), F.col("c.tool_calls.name").alias("name"),
                     F.col("c.tool_calls.arguments").alias("text"), F.col("c.uses").alias("uses"), F.col("c.rounds").alias("round"),
                     (F.col("c.rounds") == F.size("tool_calls")).alias("stuck")))
    results = turns.where(is_result).select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
    first = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "at_call", "name", "round")).alias("made"))
    answered = results.select("conv_id", "call_id", F.lit(True).alias("answered")).distinct()
    met = (making.select("conv_id", "turn", F.posexplode("uses").alias("at_call", "used"))
           .select("conv_id", "turn", "at_call", F.explode("used").alias("call_id")).join(answered, ["conv_id", "call_id"])
           .join(first, ["conv_id", "call_id"]).where("made.turn <= turn")
           .groupBy("conv_id", "turn", "at_call").agg(F.collect_set("call_id").alias("met")))
    unmet = F.array_except("uses", F.coalesce("met", F.array().cast("array<string>")))
    none, nothing = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    steps = (
        turns.where(~is_result).select(
            "conv_id", F.col("turn").alias("at_turn"), F.lit(0).alias("round"), F.lit(0).alias("stage"), F.lit(0).alias("at_call"), "turn",
            "role", "text", none.alias("call_id"), none.alias("name"), F.lit(True).alias("linked"), nothing.alias("unmet"), F.lit(False).alias("stuck"))
        .union(calls.join(answered, ["conv_id", "call_id"], "left").join(met, ["conv_id", "turn", "at_call"], "left").select(
            "conv_id", "turn", "round", F.lit(1), "at_call", "turn", none, "text", "call_id", "name", F.coalesce("answered", F.lit(False)),
            unmet, "stuck"))
        .union(results.join(first, ["conv_id", "call_id"], "left").select(
            "conv_id", F.coalesce("made.turn", "turn"), F.coalesce("made.round", F.lit(0)), F.lit(2),
            F.coalesce("made.at_call", F.lit(0)), "turn", none, "text", "call_id", "made.name", F.col("made").isNotNull(), nothing, F.lit(False))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = [format_step(row, schemas) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ORDER), pa.array([f[0] for f in formatted], pa.string()),
                 pa.array([[*map(writable, f[1])] for f in formatted], pa.list_(pa.string()))], [*ORDER, "step", "problems"])

    return steps.mapInArrow(write, "conv_id long, at_turn long, round int, stage int, at_call int, turn long, step string, problems array<string>")
