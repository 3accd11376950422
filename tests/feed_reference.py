"""A plain-Python reading of feed lines, used to check the Spark parser row by row."""

from __future__ import annotations

import json
import re

NON_BLANK = re.compile(r"[^ \t\n\x0b\f\r]")
INTEGER = re.compile(r"[+-]?[0-9]+")
FEED_DATES = {f"file{i}.json": 20190608 + i for i in range(1, 6)}


def _reject_constant(name):
    raise ValueError(name)


def parse(text: str):
    """The JSON value of the whole text, or raise ValueError."""
    return json.loads(text, parse_constant=_reject_constant)


def pages_of(body: str):
    """The pages of one line (object -> one page, array of objects -> each), else None."""
    try:
        value = parse(body)
    except ValueError:
        return None
    if isinstance(value, dict):
        return [value]
    if isinstance(value, list) and all(isinstance(x, dict) for x in value):
        return value
    return None


def reason(body: str):
    if not NON_BLANK.search(body):
        return "empty"
    try:
        parse(body)
        return "not_a_page"
    except ValueError:
        return "malformed"


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def integer(v, bits=32):
    s = text(v)
    if s is None or not INTEGER.fullmatch(s):
        return None
    n = int(s)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def flatten(r):
    """The 20 listing values of a restaurant object (None for a missing object)."""
    sw = integer(get(r, "switch_to_order_menu"))
    if sw is None:
        sw = integer(get(r, "Switch_to_order_menu"))
    return (
        integer(get(r, "R", "res_id"), 64),
        text(get(r, "name")),
        integer(get(r, "location", "country_id")),
        text(get(r, "location", "city")),
        text(get(r, "location", "address")),
        text(get(r, "location", "locality")),
        text(get(r, "location", "locality_verbose")),
        text(get(r, "location", "longitude")),
        text(get(r, "location", "latitude")),
        text(get(r, "cuisines")),
        integer(get(r, "average_cost_for_two")),
        text(get(r, "currency")),
        integer(get(r, "has_table_booking")),
        integer(get(r, "has_online_delivery")),
        integer(get(r, "is_delivering_now")),
        sw,
        integer(get(r, "price_range")),
        text(get(r, "user_rating", "aggregate_rating")),
        text(get(r, "user_rating", "rating_text")),
        text(get(r, "user_rating", "votes")),
    )


def restaurants_of(page):
    rs = page.get("restaurants")
    return rs if isinstance(rs, list) else None
