"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are its
context, and its text alone is trained on (``loss_start``, ``loss_length``, in
characters).  Turns that follow the last assistant turn come in a closing example
without a trainable part, so that the examples hold the whole conversation.

A user turn reads ``[INST]text[/INST]``, an assistant turn ``text</s>``, any other
``<s>role<s>text</s>``.  Where a text contains such a mark, a backslash after the
mark's first character keeps the two apart; ``plain`` removes it again.

Defined results: null texts and roles count as empty; turns go by number, null
first, and equal numbers by role and text; repeated rows are turns of their own; a
null conversation id is one conversation; an empty table gives an empty result.
A conversation's text must fit in a task's memory, as its last example holds it all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = r"/?(?:s>|INST\])"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?<s>.*?</s>|.*?</s>"


def escaped(text: Column) -> Column:
    """Add a backslash inside each mark, and inside each mark that has some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_MARK})", r"$1$2\\$3")


def plain(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_MARK})", "$1$2$3")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Examples of conversations (conv_id, turn, role, text): their text, the
    part of it to train on, and whether the example is its conversation's last."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def marked(t: Column) -> Column:
        role, text = t["role"], escaped(t["text"])
        return (F.when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
                .when(role == "assistant", F.concat(text, F.lit("</s>")))
                .otherwise(F.concat(F.lit("<s>"), escaped(role), F.lit("<s>"), text,
                                    F.lit("</s>"))))

    targets = whole.select(
        "conv_id", F.transform("turns", marked).alias("marked"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies")).select(
        "conv_id", "marked", F.posexplode("replies").alias("at", "reply")).where(
        F.col("reply") | (F.col("at") == F.size("marked") - 1))
    context = F.array_join(F.slice("marked", F.lit(1), F.col("at")), "")
    target = F.element_at("marked", F.col("at") + 1)
    return targets.select(
        "conv_id", "at", F.concat(context, target).alias("text"),
        (F.col("at") == F.size("marked") - 1).alias("closes"),
        F.when(F.col("reply"), F.length(target) - len("</s>")).otherwise(0).alias("loss_length"),
        F.length(target).alias("last_length")).select(
        "conv_id", F.col("at").alias("target_turn"), "text",
        (F.length("text") - F.col("last_length")).alias("loss_start"), "loss_length", "closes")


def parsed_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    def turn(t: Column) -> Column:
        user, other = t.startswith("[INST]"), t.startswith("<s>")
        parts = F.split(t, "<s>")
        role = F.when(user, "user").when(other, plain(parts[1])).otherwise("assistant")
        body = (F.when(user, F.regexp_replace(t, r"^\[INST\]|\[/INST\]$", ""))
                .otherwise(F.regexp_replace(F.when(other, parts[2]).otherwise(t), "</s>$", "")))
        return F.struct(role.alias("role"), plain(body).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: per conversation its turns, and what is trained on."""
    turns = F.when(F.col("closes"), parsed_turns(F.col("text")))
    loss = plain(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select("conv_id", "target_turn", F.length("text").alias("chars"),
                           loss.alias("loss"), turns.alias("turns"))
    lines = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    per_example = read.select("conv_id", "target_turn", "chars", "loss",
                              F.size("turns").alias("n_turns"), F.sha2(lines, 256).alias("digest"))
    spoken = F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("target_turn", "loss"))), lambda x: x["loss"]), "")
    return per_example.groupBy("conv_id").agg(
        F.max("n_turns").cast("bigint").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        spoken.alias("loss"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
