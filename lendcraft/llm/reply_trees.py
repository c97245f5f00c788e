"""Chat formatting of reply trees: choose root-to-leaf paths and write each as one conversation.

Messages name the message they answer. Self-joins that double their reach give
every message its root and the score of its whole path; the best leaves of each
tree are chosen and their paths are read off the same jumps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendcraft.sources.publish import publish_parquet
from lendcraft.sources.workspace import run_folder

#: The template: ``START role BREAK text END`` for every turn.
START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that steer chat models; inside texts and roles they are broken up.
CONTROL = (START, BREAK, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BREAK)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    r"""Double every backslash and put one behind the first character of control strings."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[dict[str, int]]]:
    """One conversation as text, and the character spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role or '')}{BREAK}", escape(text or "")
        parts += [head, body, END]
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, as they were before."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _join_known(table: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """A left join in which rows with a NULL key take no part, so that they don't all meet in one task."""
    joined = table.where(F.col(key).isNotNull()).join(other, key, "left")
    return joined.unionByName(table.where(F.col(key).isNull()), allowMissingColumns=True)


def chosen_paths(messages: DataFrame, folder: str, paths_per_tree: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths, as columns path, depth, id.

    ``messages`` has columns id, parent (NULL at a root) and score. A path's
    score is the sum of its messages' scores; NULL counts as 0 and ties go to the
    smaller leaf. ``path`` is the id of its leaf. Messages whose parent does not
    exist are roots; those on a circle of replies belong to no tree.
    """
    known = messages.select("id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    up = _join_known(known, known.select(F.col("id").alias("parent"), F.lit(True).alias("there")), "parent")
    above = F.when(F.col("there"), F.col("parent"))
    # jumps[k]: the message 2^k above, with the number and the score of those passed
    jump = publish_parquet(up.select(
        "id", above.alias("to"), F.when(above.isNotNull(), 1).otherwise(0).alias("steps"), "score",
        F.col("id").alias("root"),
    ), f"{folder}/jump=0")
    jumps, messages_left, before = [jump], jump.where(F.col("to").isNotNull()).count(), None
    while messages_left and messages_left != before:
        further = jump.select(
            F.col("id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"),
            F.col("score").alias("added"), F.col("root").alias("next_root"))
        jump = publish_parquet(_join_known(jump, further, "to").select(
            "id", F.col("next").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("score") + F.coalesce("added", F.lit(0.0))).alias("score"),
            F.coalesce("next_root", "root").alias("root"),
        ), f"{folder}/jump={len(jumps)}")
        jumps.append(jump)
        before, messages_left = messages_left, jump.where(F.col("to").isNotNull()).count()
    leaves = jump.where("to is null").join(up.select(above.alias("id")).distinct(), "id", "left_anti")
    best = Window.partitionBy("root").orderBy(F.desc("score"), "id")
    path = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= paths_per_tree).select(
        F.col("id").alias("path"), F.col("steps").alias("depth"), "id")
    # every message of a path is reached from its leaf by one set of jumps
    for k in reversed(range(len(jumps) - 1)):
        step = jumps[k].where(F.col("to").isNotNull()).select("id", "to")
        further = path.join(step, "id").select("path", (F.col("depth") - (1 << k)).alias("depth"), F.col("to").alias("id"))
        path = publish_parquet(path.unionByName(further), f"{folder}/path={k}")
    return path


def format_paths(
    messages: DataFrame, id_column: str = "id", parent_column: str = "parent", role_column: str = "role",
    text_column: str = "text", score_column: str | None = None, paths_per_tree: int = 1,
) -> DataFrame:
    """Write the best paths of every reply tree as conversations for training.

    Returns ``path`` (the id of its last message), ``root``, ``turns``,
    ``formatted`` and ``loss_spans``, the character spans of the assistant's
    texts. NULL roles and texts count as empty. Ids must be unique: of messages
    with the same id, one is used; those with a NULL id are left out. Other
    columns are not read.
    """
    folder = run_folder(messages.sparkSession, "reply_trees")
    named = messages.select(
        F.col(id_column).alias("id"), F.col(parent_column).alias("parent"), F.col(role_column).alias("role"),
        F.col(text_column).alias("text"), (F.col(score_column) if score_column else F.lit(0.0)).alias("score"),
    ).where("id is not null").dropDuplicates(["id"])
    paths = chosen_paths(named.select("id", "parent", "score"), folder, paths_per_tree)
    # a conversation is one text, so its turns have to meet in one row
    turns = paths.join(named.select("id", "role", "text"), "id").groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("depth", "id", "role", "text"))).alias("turns"))
    done = F.arrow_udf(_format, "struct<formatted: string, loss_spans: array<struct<start: int, end: int>>>")("turns")
    return turns.select("path", F.col("turns")[0]["id"].alias("root"), F.size("turns").alias("turns"), done.alias("chat")).select(
        "path", "root", "turns", "chat.formatted", "chat.loss_spans")


def _format(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.struct([
        ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
    for batch in batches:
        rows = []
        for turns in batch:
            formatted, spans = format_turns([(t["role"], t["text"]) for t in turns.as_py()])
            rows.append({"formatted": formatted, "loss_spans": spans})
        yield pa.array(rows, kind)


def replies_in_order(conversations: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Flat conversations as reply trees: adds ``id`` and ``parent``, each row answering the one before.

    Ids are structs of the conversation's key and the row's place. A conversation
    has to fit one row in the end, so its rows may meet in one window.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    placed = conversations.withColumn("id", F.struct(F.col(key).alias("key"), place.alias("place")))
    parent = F.when(F.col("id.place") > 1, F.struct(F.col("id.key").alias("key"), (F.col("id.place") - 1).alias("place")))
    return placed.withColumn("parent", parent)
