"""Chat conversations as training texts of limited length.

Running sums of the turns' tokens cut a conversation into windows of whole turns. Every
window begins with the system turn and repeats a few turns from before, and the loss
mask covers each assistant turn in exactly one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Where a control string of this or another common template would begin, and backslashes.
_CONTROL = r"\\|(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    """Breaks up control strings inside a text with a backslash; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def most_tokens(piece: Column) -> Column:
    """The UTF-8 bytes of a formatted turn: no byte-level tokenizer makes more tokens of it."""
    return F.octet_length(piece).cast("long")


def chat_windows(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    tokens: Column | None = None,
) -> DataFrame:
    """Formats ``conv_id``, ``turn``, ``role``, ``text`` rows into windows of whole turns.

    Returns one row per window: ``conv_id``, ``window`` (from 1), ``text``, ``loss_spans``
    (start and length in code points of each new assistant text), ``repeated_turns`` (turns at
    the beginning that an earlier window has too) and ``tokens``. A window stays within
    ``max_tokens`` unless its system turn, or a single turn of over half of what the system
    turn and the history leave, is too long; such a turn gets a window of its own.

    ``tokens`` counts a turn's tokens, with those of its template marks. Without it each
    byte of the formatted turn counts as one, which fills windows less but never too much
    in any script.

    A null text or role is empty; rows with a null ``conv_id`` form one conversation.
    Turns with the same number follow by role, then text, and repeated rows stay. Only a
    conversation's first turn can be its system turn. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    piece = F.concat(F.lit(BEGIN), escape(role), F.lit(MIDDLE), escape(text), F.lit(END))
    count = most_tokens(piece) if tokens is None else tokens
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), piece.alias("piece"), count.alias("tokens"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("n", F.row_number().over(by_turn)).withColumn("system", F.expr("n = 1 and role = 'system'"))
    rows = rows.withColumn("prompt", F.first(F.when(F.col("system"), F.struct("piece", "tokens"))).over(so_far))
    room = F.greatest(F.lit(max_tokens - history_tokens) - F.coalesce("prompt.tokens", F.lit(0)), F.lit(2))
    rows = rows.withColumn("half", F.floor(room / 2)).withColumn("long", F.expr("not system and tokens > half"))
    rows = rows.withColumn("short_tokens", F.expr("if(system or long, 0, tokens)"))
    rows = rows.withColumn("earlier", F.coalesce(F.sum("short_tokens").over(before), F.lit(0)))
    rows = rows.withColumn("span", F.struct(F.count_if("long").over(so_far), "long", F.floor(F.col("earlier") / F.col("half"))))
    changed = F.coalesce(F.lag("system").over(by_turn), F.lit(True)) | (F.lag("span").over(by_turn) != F.col("span"))
    rows = rows.withColumn("begins", ~F.col("system") & changed)
    rows = rows.withColumn("window", F.greatest(F.count_if("begins").over(so_far), F.lit(1)))
    rows = rows.withColumn("total", F.sum("tokens").over(so_far))
    again = [
        F.when(
            ~F.col("system") & F.lead("begins", k).over(by_turn) & (F.lead("total", k - 1).over(by_turn) - F.col("total") + F.col("tokens") <= history_tokens),
            F.struct(F.lead("window", k).over(by_turn).alias("window"), F.lit(True).alias("repeated")),
        )
        for k in range(1, history_turns + 1)
    ]
    places = F.array_compact(F.array(F.struct("window", F.lit(False).alias("repeated")), *again))
    rows = rows.withColumn("places", places).withColumn("place", F.explode("places")).select(
        "conv_id", "place.*", "n", "role", "text", "piece", "tokens", F.when(F.col("place.window") > 1, F.col("prompt")).alias("prompt")
    )
    in_window = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.char_length("piece")).over(in_window), F.lit(0)) + F.coalesce(F.char_length("prompt.piece"), F.lit(0))
    head = F.char_length(F.concat(F.lit(BEGIN + MIDDLE), escape(F.col("role"))))
    length = F.char_length("piece") - head - len(END)
    loss = F.when(~F.col("repeated") & (F.col("role") == "assistant"), F.struct((offset + head).alias("start"), length.cast("long").alias("length")))
    rows = rows.withColumn("loss", loss)
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("n", "piece"))), lambda x: x["piece"])
    prompt = F.first("prompt")
    return rows.groupBy("conv_id", "window").agg(
        F.concat(F.coalesce(prompt["piece"], F.lit("")), F.array_join(pieces, "")).alias("text"),
        F.array_sort(F.collect_list("loss")).alias("loss_spans"),
        (F.count_if("repeated") + F.max(F.col("prompt").isNotNull().cast("int"))).alias("repeated_turns"),
        (F.sum("tokens") + F.coalesce(prompt["tokens"], F.lit(0))).alias("tokens"),
    )


def new_turns() -> Column:
    """The turns (role, text) that a window's text has for the first time, read from the text."""
    parts = F.split(F.col("text"), F.lit(r"\Q" + END + r"\E"))
    parts = F.slice(parts, F.col("repeated_turns").cast("int") + 1, F.size(parts) - 1 - F.col("repeated_turns").cast("int"))
    side = lambda x, i: unescape(F.split(x, F.lit(r"\Q" + MIDDLE + r"\E"))[i])
    return F.transform(parts, lambda x: F.struct(side(F.substring(x, len(BEGIN) + 1, 2**31 - 1), 0).alias("role"), side(x, 1).alias("text")))
