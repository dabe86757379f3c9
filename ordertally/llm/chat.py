"""Chat examples from the perspective of every participant.

A dialogue of several speakers gives one training example for each of them: in
it that speaker is the assistant, all others are named users, and the loss mask
covers only what the speaker says. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.storage import written
from ordertally.operators.sequence import with_sequence_number

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: A dialogue is rendered in parts of at most so many turns, which bounds the rows gathered for one example.
PART_TURNS = 1_000
#: So many different system messages of a dialogue are repeated at the head of its later parts.
SYSTEM_TURNS = 500
SYSTEM = "system"


def _speaker(role: Column) -> Column:
    """A name that is safe inside the markup; a null or blank role is an unknown speaker."""
    name = F.regexp_replace(F.trim(F.coalesce(role, F.lit(""))), r"[^\p{L}\p{N}._-]+", "_")
    return F.when(name == "", F.lit("unknown")).otherwise(name)


def _in_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``: each ``dialogue``'s rows in their order, cut after every ``part_turns`` of them."""
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    numbered = with_sequence_number(rows, ["dialogue", "said_turn", "row"], "at")
    starts = numbered.groupBy("dialogue").agg(F.min("at").alias("start"))
    part = F.floor((F.col("at") - F.col("start")) / part_turns).cast("long")
    return numbered.join(starts, "dialogue").withColumn("part", part)


def _gathered() -> Column:
    return F.sort_array(F.collect_list("said_turn")).alias("turns")


def _long_views(rows: DataFrame, long: DataFrame, part_turns: int) -> DataFrame:
    """``conv_id, part, speaker, turns`` for each part of the dialogues in ``long`` and each speaker of the whole dialogue."""
    numbered = _in_parts(rows, part_turns)
    parts = long.select("dialogue", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / part_turns))).alias("part"))
    is_system = F.col("said_turn.name") == SYSTEM
    speakers = numbered.where(~is_system).select("dialogue", F.col("said_turn.name").alias("speaker")).distinct()

    first = F.min(F.struct("said_turn", F.col("part").alias("said_in"))).alias("first")
    system = numbered.where(is_system).groupBy("dialogue", "said_turn.said").agg(first).select("dialogue", "first.*")
    place = F.row_number().over(Window.partitionBy("dialogue").orderBy("said_turn"))
    system = system.withColumn("place", place).where(F.col("place") <= SYSTEM_TURNS)
    # They sort before the part's own turns, as they come from earlier ones.
    heads = system.join(parts, "dialogue").where(F.col("part") > F.col("said_in"))

    columns = ["dialogue", "part", "said_turn"]
    whole = numbered.select(columns).unionByName(heads.select(columns)).groupBy("dialogue", "part").agg(_gathered())
    views = whole.join(speakers.join(parts, "dialogue"), ["dialogue", "part"])
    ids = long.select("dialogue", F.col("long_id").alias("conv_id"))
    return views.join(ids, "dialogue").select("conv_id", "part", "speaker", "turns")


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One example for each dialogue and speaker of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id, part, speaker, n_turns, n_trained, text, mask``. ``text``
    has every turn in its order, as ``<|im_start|>role name`` and the content:
    the speaker's own turns as ``assistant``, those of role ``system`` as
    ``system``, and all others as ``user`` with their name. ``mask`` has the
    character ranges ``start, stop`` of the speaker's contents and their end
    marks, on which a model is to be trained; ``n_trained`` counts those turns.

    A null text is an empty turn, a null or blank role the speaker ``unknown``.
    Turns with equal or no number are ordered by role and text, and those
    without one come first. Markup inside a text is broken up with a space. Rows
    without a ``conv_id`` are one dialogue. System messages alone give no
    example. Other columns are ignored.

    ``part`` is 0 but for dialogues of more than ``part_turns`` rows, which
    continue in further parts of that many. Every speaker of the dialogue has an
    example of each part, also of those in which they say nothing. A part begins
    with the system messages of the parts before it, equal ones once and at most
    the first ``SYSTEM_TURNS``; ``n_turns`` counts them too.
    """
    text = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), _speaker(F.col("role").cast("string")).alias("name"), text.alias("said"))
    rows = turns.select("conv_id", turn.alias("said_turn"))
    long = turns.groupBy(F.col("conv_id").alias("long_id")).agg(F.count("*").alias("n")).where(F.col("n") > part_turns)
    long = written(long.withColumn("dialogue", F.monotonically_increasing_id()), "long-dialogues")
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))

    dialogues = rows.join(long, is_long, "left_anti").groupBy("conv_id").agg(_gathered())
    names = F.array_distinct(F.transform("turns", lambda t: t["name"]))
    speaker = F.explode(F.filter(names, lambda name: name != SYSTEM)).alias("speaker")
    views = dialogues.select("conv_id", F.lit(0).cast("long").alias("part"), speaker, "turns")
    if not long.isEmpty():
        views = views.unionByName(_long_views(rows.join(long, is_long), long, part_turns))

    def head(t: Column) -> Column:
        role = F.when(t["name"] == F.col("speaker"), F.lit("assistant")).when(t["name"] == SYSTEM, F.lit(SYSTEM))
        return F.concat(F.lit(BEGIN), F.coalesce(role, F.concat(F.lit("user name="), t["name"])), F.lit("\n"))

    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            head(t).alias("head"), F.concat(t["said"], F.lit(END)).alias("body"), (t["name"] == F.col("speaker")).alias("own")
        ),
    )
    views = views.select("conv_id", "part", "speaker", pieces.alias("pieces"))

    def add_range(state: Column, piece: Column) -> Column:
        """Walk along the text: where it has come to, and the ranges so far."""
        start = state["at"] + F.length(piece["head"])
        stop = start + F.length(piece["body"])
        own = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        ranges = F.when(piece["own"], F.concat(state["mask"], own)).otherwise(state["mask"])
        return F.struct((stop + 1).alias("at"), ranges.alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("mask"))
    return views.select(
        "conv_id",
        "part",
        "speaker",
        F.size("pieces").alias("n_turns"),
        F.size(F.filter("pieces", lambda p: p["own"])).alias("n_trained"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", nothing, add_range, lambda state: state["mask"]).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations from the perspective of each of their speakers."""
    return rotate_perspectives(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
