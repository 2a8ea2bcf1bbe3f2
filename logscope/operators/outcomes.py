"""What comes of a visitor's request: an exit after an error, a page opened after a search, an order after a link.

Requests are valid lines with a readable time. A line of a file that was shipped twice
counts once. A client may send a third of all requests, so its requests are looked at an
hour at a time, or counted by second first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.visits import page_of, timed_requests

#: Two requests further apart belong to different visits.
GAP_SECONDS = 1800


def with_next(rows: DataFrame, group: str = "ip", wanted: Column | None = None, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``rows`` with ``next``: the first later ``t`` of a ``wanted`` row of the ``group`` within the gap, or null.

    Time is cut into stretches that are worked on apart, so a busy group spreads over
    many tasks. ``wanted`` rows near the start of a stretch are shown to the one before
    as well, which needs nothing of them but their time.
    """
    length = 2 * gap_seconds
    stretch = F.floor(F.col("t") / length)
    near_start = F.col("t") % length < gap_seconds
    seen_from = F.when(near_start if wanted is None else near_start & wanted, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    at_home = F.col("__stretch") == stretch
    needed = [F.col(c) if c in (group, "t") else F.when(at_home, F.col(c)).alias(c) for c in rows.columns]
    shown = rows.withColumn("__stretch", F.explode(seen_from)).select(*needed, "__stretch")
    later = Window.partitionBy(group, "__stretch").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    following = F.min(F.col("t") if wanted is None else F.when(~at_home | wanted, F.col("t"))).over(later)
    known = shown.withColumn("next", following).where(at_home)
    return known.select(*rows.columns, F.when(F.col("next") - F.col("t") <= gap_seconds, F.col("next")).alias("next"))


def _once(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["file_name", "line_no"])


def error_exits(lines: DataFrame, codes: tuple[int, ...] = (404, 500)) -> DataFrame:
    """How often clients leave after an error on a page: ``page, errors, error_exits, others, other_exits``.

    A request is an exit if its client sends none at a later second within 30 minutes.
    ``others`` are the page's requests with other answers. Pages without errors are left out.
    """
    requests = timed_requests(lines, ("file_name", "line_no"), page=page_of(F.col("url")))
    requests = _once(requests.select("file_name", "line_no", "ip", "t", "page", F.col("code").isin(*codes).alias("error")))
    # Not counted by second first: few requests share one, and all would be moved once more.
    error, leaves = F.col("error"), F.col("next").isNull()
    pages = with_next(requests.select("ip", "t", "page", "error")).groupBy("page").agg(
        F.count_if(error).alias("errors"),
        F.count_if(error & leaves).alias("error_exits"),
        F.count_if(~error).alias("others"),
        F.count_if(~error & leaves).alias("other_exits"),
    )
    return pages.where("errors > 0")


def search_term(url: Column, page: str = "/recherche", name: str = "q") -> Column:
    """What was searched for, in lower case with single spaces; null if nothing or if an escape is broken."""
    parts = F.split(F.substr(url, F.lit(len(page) + 2)), "&")
    raw = F.substr(F.get(F.filter(parts, lambda p: p.startswith(f"{name}=")), F.lit(0)), F.lit(len(name) + 2))
    text = F.try_url_decode(F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})"), raw))
    # Bytes that are no UTF-8 come out as the replacement character.
    broken = text.contains("�") & ~raw.contains("�") & ~F.upper(raw).contains("%EF%BF%BD")
    term = F.lower(F.trim(F.regexp_replace(text, r"[ \t\n\r\x0B\f]+", " ")))
    return F.when(url.startswith(f"{page}?") & ~broken & (term != ""), term)


def search_success(lines: DataFrame, folder: str = "/catalogue/") -> DataFrame:
    """How often a search is followed by a page in ``folder`` within 30 minutes: ``term, searches, followed``.

    Successful GET requests count; the page must come at a later second.
    """
    fits = (F.col("method") == "GET") & (F.col("code") < 400)
    opened = F.col("url").startswith(folder)
    requests = timed_requests(
        lines, ("file_name", "line_no"), term=F.when(fits, search_term(F.col("url"))), opened=fits & opened
    ).where("opened or term is not null")
    requests = _once(requests.select("file_name", "line_no", "ip", "t", "term", "opened"))
    seconds = requests.groupBy("ip", "t", "term", "opened").agg(F.count("*").alias("n"))
    searches = with_next(seconds, wanted=F.col("opened")).where("term is not null")
    followed = F.sum(F.when(F.col("next").isNotNull(), F.col("n")))
    return searches.groupBy("term").agg(F.sum("n").alias("searches"), F.coalesce(followed, F.lit(0)).alias("followed"))


def campaign_orders(lines: DataFrame, name: str = "ref", order_page: str = "/commande/confirmation") -> DataFrame:
    """Visitors that each link code brings and their orders: ``ref, clients, orders``.

    A client and a confirmation address make one order, at the earliest time. It belongs
    to the code the client came with last, however long before; of codes in the same
    second, to the smallest. Orders without a code, if any, have a null ``ref``.
    """
    parts = F.split(F.substr(F.col("url"), F.length(page_of(F.col("url"))) + 2), "&")
    coded = F.filter(parts, lambda p: p.startswith(f"{name}=") & (F.length(p) > len(name) + 1))
    ref = F.substr(F.get(coded, F.lit(0)), F.lit(len(name) + 2))
    order = F.when(page_of(F.col("url")) == order_page, F.col("url"))
    good = F.col("code") < 400
    requests = timed_requests(lines, ref=F.when(good, ref), order=F.when(good, order))
    # An order keeps its earliest time only, a link code all of them.
    seen = F.array(
        F.when(F.col("ref").isNotNull(), F.struct("ref", F.lit(None).cast("string").alias("order"), F.col("t").alias("touch"))),
        F.when(F.col("order").isNotNull(), F.struct(F.lit(None).cast("string").alias("ref"), "order", F.lit(None).cast("long").alias("touch"))),
    )
    events = requests.select("ip", "t", F.inline(F.array_compact(seen))).groupBy("ip", "ref", "order", "touch").agg(F.min("t").alias("t"))
    seconds = events.groupBy("ip", "t").agg(F.collect_set("ref").alias("refs"), F.count("order").alias("orders"))
    latest = F.last(F.array_min("refs"), ignorenulls=True).over(Window.partitionBy("ip").orderBy("t"))
    credit = F.when(F.col("orders") > 0, F.struct(F.col("latest").alias("ref"), F.lit(None).cast("string").alias("ip"), "orders"))
    touches = F.transform("refs", lambda r: F.struct(r.alias("ref"), F.col("ip"), F.lit(0).cast("long").alias("orders")))
    shares = seconds.withColumn("latest", latest).select(F.inline(F.array_compact(F.concat(touches, F.array(credit)))))
    return shares.groupBy("ref").agg(F.count_distinct("ip").alias("clients"), F.sum("orders").alias("orders"))
