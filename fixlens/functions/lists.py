"""Expressions that render an issue's lists and change-history field names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_joined(values: Column) -> Column:
    """Join non-null entries with single spaces; null when there is no non-null entry."""
    kept = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, " "))


def reversed_space_joined(values: Column) -> Column:
    """As space_joined, in reversed list order (not sorted)."""
    return space_joined(F.reverse(values))


def _direction(links: Column, side: str) -> Column:
    entries = F.filter(links, lambda link: link[side].isNotNull())
    rendered = F.transform(
        entries, lambda link: F.concat(F.coalesce(link["type"], F.lit("None")), F.lit(":"), link[side])
    )
    return F.when(F.size(links) > 0, F.array_join(rendered, "\n"))


def inward_links(links: Column) -> Column:
    """Newline-joined 'Type:KEY' of inward links; null without links, '' when none points inward."""
    return _direction(links, "inward_key")


def outward_links(links: Column) -> Column:
    """Newline-joined 'Type:KEY' of outward links; null without links, '' when none points outward."""
    return _direction(links, "outward_key")


def field_name(field: Column) -> Column:
    """First character upper-cased, the rest lower-cased: 'Fix Version' gives 'Fix version'."""
    return F.concat(F.upper(F.substring(field, 1, 1)), F.lower(F.substring(field, 2, 1 << 30)))


def times_stats(items: Column, keep=None):
    """Count, least and greatest ``created`` of an array of structs, optionally filtered.

    A null or empty list counts 0; null times are ignored by the least and greatest.
    """
    if keep is not None:
        items = F.filter(items, keep)
    created = F.transform(items, lambda x: x["created"])
    return F.coalesce(F.size(items).cast("long"), F.lit(0).cast("long")), F.array_min(created), F.array_max(created)
