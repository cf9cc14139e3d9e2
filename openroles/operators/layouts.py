"""Fields that a board has moved or dropped in its page markup.

Every page is read as the paths of its elements that hold text. A path in use
on most of a board's pages in one round of captures and no longer in the next
is reported with the path that shows its texts now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openroles.functions import dom
from openroles.operators.extract import read_pages
from openroles.session import materialize

#: Share of a board's pages, in percent, that must have a path for it to be in use.
LEAST_PAGES = 50


def text_paths(source: str, root: dom.Node) -> dict:
    """Paths of the elements that directly hold text, each with the text of its first element."""
    found: dict[str, str] = {}
    waiting = [(child, "") for child in reversed(root.elements())]
    while waiting:
        node, above = waiting.pop()
        name = node.tag + (f".{node.attrs['class']}" if "class" in node.attrs else "")
        path = f"{above}/{name}" if above else name
        text = "".join(c for c in node.children if isinstance(c, str)).strip()
        if text:
            found.setdefault(path, text)
        waiting += [(child, path) for child in reversed(node.elements())]
    return {"paths": list(found), "texts": list(found.values())}


def layout_changes(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Paths that went out of use: ``source``, ``round``, ``old_path``, ``new_path`` and ``urls``.

    ``pages`` has one row per ``source``, ``round`` (numbered without gaps)
    and ``url``, with its ``html``. ``new_path`` came into use in the same
    round and shows the old path's text on ``urls`` pages, more than any
    other; it is NULL if none does.
    """
    read = read_pages(pages.select("source", "round", "url", "html"), text_paths, "paths array<string>, texts array<string>")
    total = pages.groupBy("source", "round").agg(F.count("*").alias("pages"))
    shown = read.select("source", "round", "url", F.explode(F.arrays_zip("paths", "texts")).alias("at"))
    shown = shown.select("source", "round", "url", F.col("at.paths").alias("path"), F.col("at.texts").alias("text"))
    shown = materialize(shown, pages.sparkSession, "text-paths")  # read several times, but parsed once
    used = shown.groupBy("source", "round", "path").count().join(total, ["source", "round"])
    # Each page has few paths, so few can be on most pages, however many pages there are.
    used = used.filter(F.col("count") * 100 >= F.col("pages") * least_pages).select("source", "round", "path")
    before = used.withColumn("round", F.col("round") + 1).join(total, ["source", "round"]).select("source", "round", "path")
    gone, new = before.join(used, ["source", "round", "path"], "left_anti"), used.join(before, ["source", "round", "path"], "left_anti")
    first = total.groupBy("source").agg(F.min("round").alias("first"))
    new = new.join(first, "source").filter("round > first").select("source", "round", "path")

    def texts(paths: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        return rows.join(F.broadcast(paths), ["source", "round", "path"]).withColumnRenamed("path", name)

    old = texts(gone, shown.withColumn("round", F.col("round") + 1), "old_path")
    moved = old.join(texts(new, shown, "new_path"), ["source", "round", "url", "text"])
    moved = moved.groupBy("source", "round", "old_path", "new_path").agg(F.count("*").alias("urls"))
    best = moved.groupBy("source", "round", "old_path").agg(F.min(F.struct((-F.col("urls")).alias("order"), "new_path")).alias("best"))
    found = gone.withColumnRenamed("path", "old_path").join(best, ["source", "round", "old_path"], "left")
    return found.select("source", "round", "old_path", "best.new_path", F.coalesce(-F.col("best.order"), F.lit(0)).cast("long").alias("urls"))
