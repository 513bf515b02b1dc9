"""Format conversations as training windows of a bounded number of tokens.

Running sums of the turns' tokens say which window a turn belongs to, so windows
begin and end with whole turns.  Each window repeats the system turn and a few
turns of history; only assistant texts that are new in it count for the loss.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that tokenizers may read as control tokens; inside texts they get a backslash behind their first sign.
CONTROL = r"([<\[])(\\*)(\|(?:im_start|im_end|endoftext)\||/?s>|/?INST\])"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")
#: A rough count of the tokens in a text: parts of words, and other signs one by one.
TOKEN = r"[\p{L}\p{N}]{1,6}|[^\s\p{L}\p{N}]"
#: Tokens that mark a turn and name its role.
TURN_TOKENS = 5
SYSTEM, ASSISTANT = "system", "assistant"
#: Turn numbers of a conversation that are worked on together.
STRETCH_BITS = 10


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def placed_turns(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """``turns`` with the key of each one's window in ``own``, and all its windows in ``windows``.

    Without the system turn, the tokens of a stretch are numbered from 0.  Every
    ``step`` tokens a new window is due, which takes the turns that end before the
    next one is.  It repeats the whole turns among the ``history`` tokens before
    it.  A turn that began even earlier gets the even window before it for itself.
    """
    whole = Window.partitionBy("conv", "stretch")
    order = whole.orderBy(F.desc("copied"), F.asc_nulls_first("turn"), "role", "text")
    until_now = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_system = F.col("role") == SYSTEM
    due = F.col("bucket") * F.col("step")
    next_bucket = F.floor((F.col("start") + history) / F.col("step"))
    repeats = F.array_contains("keys", 2 * next_bucket + 1) & (next_bucket * F.col("step") >= F.col("end"))
    return (
        turns.withColumn("number", F.row_number().over(order))
        .withColumn("system", is_system & (F.sum(is_system.cast("int")).over(until_now) == 1))
        .withColumn("length", F.when(F.col("system"), 0).otherwise(F.col("tokens")))
        .withColumn("end", F.sum("length").over(until_now))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("step", F.greatest(budget - history - F.coalesce(F.max(F.when(F.col("system"), F.col("tokens"))).over(whole), F.lit(0)), F.lit(max(history, 1))))
        .withColumn("bucket", F.floor((F.col("end") - 1) / F.col("step")))
        .withColumn("key", F.when(~F.col("system"), 2 * F.col("bucket") + (F.col("start") >= due - history).cast("long")))
        .withColumn("own", F.coalesce("key", F.lead("key").over(order), F.lag("key").over(order), F.lit(1)))
        .withColumn("keys", F.collect_set("own").over(whole))
        .withColumn(
            "windows",
            F.when(F.col("system"), F.filter("keys", lambda k: k >= F.col("own")))
            .when(repeats, F.array("own", 2 * next_bucket + 1))
            .otherwise(F.array("own")),
        )
    )


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    tokens: str | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Training windows of all conversations: ``conv_id``, ``stretch``, ``window``, ``text``, ``loss``, ``repeated``.

    ``text`` marks every turn and its role; control strings inside the turns are
    escaped, and :func:`read_turns` restores them.  ``loss`` lists (start, length)
    in characters of the assistant texts to learn from, each in one window only.
    The first ``repeated`` turns of a window also stand in an earlier one: the
    first system turn of the conversation, and turns of up to ``history`` tokens.
    Sorted by ``stretch`` and ``window``, the other turns are the conversation.

    A window has at most ``budget`` tokens, unless the system turn and one more
    turn, or they and the history, are larger by themselves: turns are never cut.
    ``tokens`` names a column with the number of tokens of each turn; without it,
    they are estimated from the text.

    Turns are in order of their numbers, null first, then of role and text;
    repeated rows are turns of their own.  Null roles and texts read as empty.
    Rows with a null ``conv_id`` are left out.  Every 1,024 turn numbers a new
    stretch begins, whose first window has no history, so a very long conversation
    is spread over tasks.  Further columns are ignored.
    """
    size = F.col(tokens) if tokens else F.regexp_count(F.col(text), F.lit(TOKEN))
    source = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"),
        F.coalesce(F.shiftright(F.col(turn).cast("long"), STRETCH_BITS), F.lit(-1 << 62)).alias("stretch"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
        (F.coalesce(size, F.lit(0)) + TURN_TOKENS).cast("long").alias("tokens"),
        F.lit(False).alias("copied"),
    )
    # The first system turn also opens each later stretch.
    stretches = source.select("conv", F.col("stretch").alias("later")).distinct()
    systems = source.where(F.col("role") == SYSTEM).join(stretches, "conv").where("later > stretch")
    copies = systems.groupBy("conv", "later").agg(F.min(F.struct("stretch", "turn", "text", "tokens")).alias("first"))
    copies = copies.select("conv", F.col("later").alias("stretch"), "first.turn", F.lit(SYSTEM), "first.text", "first.tokens", F.lit(True))

    placed = placed_turns(source.union(copies), budget, history).withColumn("window", F.explode("windows"))
    repeated = F.col("copied") | (F.col("window") != F.col("own"))
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    learned = ~repeated & (F.col("role") == ASSISTANT)
    parts = F.struct("number", repeated.alias("repeated"), head.alias("head"), escape(F.col("text")).alias("body"), learned.alias("learned"))
    windows = placed.groupBy("conv", "stretch", "window").agg(F.array_sort(F.collect_list(parts)).alias("parts"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def masked(seen: Column, part: Column) -> Column:
        start, length = seen["at"] + F.length(part["head"]), F.length(part["body"])
        own = F.array(F.struct(start.alias("start"), length.alias("length")))
        loss = F.when(part["learned"], F.concat(seen["loss"], own)).otherwise(seen["loss"])
        return F.struct((start + length + len(END)).alias("at"), loss.alias("loss"))

    return windows.select(
        F.col("conv").alias(conv_id),
        "stretch",
        "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.aggregate("parts", nothing, masked, lambda seen: seen["loss"]).alias("loss"),
        F.size(F.filter("parts", lambda p: p["repeated"])).alias("repeated"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with their new turns as ``turns`` (role, text), and ``learned``, the texts under the loss mask."""
    parts = F.split("text", rf"\Q{END}\E")
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))

    def restored(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(head) + 2)
        return F.struct(F.url_decode(F.substr(head, F.lit(len(START) + 1))).alias("role"), unescape(body).alias("text"))

    learned = F.transform("loss", lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])))
    return windows.withColumns({"turns": F.transform(new, restored), "learned": learned})


def conversation_digests(windows: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from its windows, to compare with the source.

    ``turns_sha256`` is over role, line end, text and line end of every turn;
    ``loss_chars`` and ``loss_sha256`` are of all texts under the loss mask, with
    nothing between them; ``formatted_chars`` counts what the windows hold.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_turns(windows).select(
        conv_id,
        F.size("turns").alias("n"),
        F.length("text").alias("chars"),
        F.struct("stretch", "window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("part"),
    )
    whole = read.groupBy(conv_id).agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        conv_id,
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
