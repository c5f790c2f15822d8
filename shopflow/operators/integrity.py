"""Integrity rules: checks, keys and links, as filters and joins.

A rule never drops the batch: rows that break one are reported or set aside
with the names of every rule they break, and the rest goes on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.tables import Tables


def invalid_prices(t: Tables) -> DataFrame:
    """Products whose price is 0 or below (a null price passes this check)."""
    return t.products.filter(F.col("price") <= 0).select("product_id", "price")


def invalid_ratings(t: Tables) -> DataFrame:
    """Distinct (review_id, rating) with a rating outside 1 to 5 (null passes)."""
    return (t.reviews.filter((F.col("rating") < 1) | (F.col("rating") > 5))
            .select("review_id", "rating").distinct())


# Primary keys of the raw tables.
PRIMARY_KEYS = {
    "customers": ["customer_id", "source_system"],
    "inventory": ["product_id", "warehouse_id"],
    "customer_orders": ["order_id"],
    "order_items": ["order_id", "line_no"],
    "order_events": ["event_id"],
    "reviews": ["review_id"],
}


def key_text(cols: list[str]) -> Column:
    """Key columns as text joined with '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(t: Tables, keys: dict[str, list[str]] | None = None) -> DataFrame:
    """Key values held by more than one row, with row and variant counts.

    Keys are counted first, on their columns alone; whole rows are read only
    of the keys that repeat, to count their variants.
    """
    keys = keys or PRIMARY_KEYS
    parts = []
    for name, cols in keys.items():
        df = t[name]
        repeated = (df.groupBy(*cols).agg(F.count("*").alias("_k")).filter(F.col("_k") > 1)
                    .select(*[F.col(c).alias(f"_{c}") for c in cols]))
        same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols]
        rows = (df.join(repeated, reduce(and_, same_key), "left_semi")
                .groupBy(*df.columns).agg(F.count("*").alias("_n")))
        per_key = (rows.groupBy(*cols)
                   .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_variants"))
                   .filter(F.col("n_rows") > 1))
        parts.append(per_key.select(F.lit(name).alias("table_name"), key_text(cols).alias("key_value"),
                                    F.col("n_rows").cast("long"), F.col("n_variants").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign-key links: child table and column, parent table and column.
LINKS = [
    ("order_items", "order_id", "customer_orders", "order_id"),
    ("order_events", "order_id", "customer_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
    ("customer_orders", "status_id", "order_status", "status_id"),
    ("customer_orders", "payment_method_id", "payment_method", "payment_method_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "category_id", "product_category", "category_id"),
]


def orphan_rows(t: Tables, links=None) -> DataFrame:
    """Non-null foreign-key values without a parent, with their row counts.

    Child values are counted first, so each anti-join sees one row per
    distinct value however often a value repeats.
    """
    parts = []
    for child, ccol, parent, pcol in links or LINKS:
        counts = (t[child].filter(F.col(ccol).isNotNull()).groupBy(ccol)
                  .agg(F.count("*").alias("n_rows")))
        parents = t[parent].select(F.col(pcol).alias(ccol))
        missing = counts.join(parents, ccol, "left_anti")
        parts.append(missing.select(F.lit(f"{child}.{ccol}").alias("link"),
                                    F.col(ccol).cast("long").alias("orphan_value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Rule:
    """A named rule. `kind` is one of:

    * ``check``: `test` is a Column that is false for a breaking row (a null
      result passes, as in SQL).
    * ``not_null``: `columns` must all be set.
    * ``unique``: `columns` form a key; every row sharing a value breaks it.
    * ``foreign``: non-null `columns` must appear in `parent` under
      `parent_columns`.
    """

    name: str
    kind: str
    test: Column | None = None
    columns: tuple[str, ...] = ()
    parent: DataFrame | None = None
    parent_columns: tuple[str, ...] = ()


def check(name: str, test: Column) -> Rule:
    return Rule(name, "check", test=test)


def not_null(name: str, *columns: str) -> Rule:
    return Rule(name, "not_null", columns=columns)


def unique(name: str, *columns: str) -> Rule:
    return Rule(name, "unique", columns=columns)


def foreign(name: str, columns: tuple[str, ...], parent: DataFrame, parent_columns: tuple[str, ...] | None = None) -> Rule:
    return Rule(name, "foreign", columns=tuple(columns), parent=parent,
                parent_columns=tuple(parent_columns or columns))


def with_reasons(df: DataFrame, rules: list[Rule], reasons_col: str = "reasons") -> DataFrame:
    """`df` plus a sorted array of the names of every rule each row breaks.

    Key rules count rows per key with a grouped count joined back (no window,
    so a hot key is counted map-side); foreign-key rules left-join the
    distinct parent keys.
    """
    out = df
    flags: list[Column] = []
    for i, rule in enumerate(rules):
        flag = f"_bad{i}"
        if rule.kind == "check":
            out = out.withColumn(flag, F.coalesce(~rule.test, F.lit(False)))
        elif rule.kind == "not_null":
            cond = F.lit(False)
            for c in rule.columns:
                cond = cond | F.col(c).isNull()
            out = out.withColumn(flag, cond)
        elif rule.kind == "unique":
            counts = (df.groupBy(*rule.columns).agg(F.count("*").alias(f"_k{i}"))
                      .filter(F.col(f"_k{i}") > 1).withColumn(flag, F.lit(True)).drop(f"_k{i}"))
            out = (out.join(counts, list(rule.columns), "left")
                   .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
        elif rule.kind == "foreign":
            keys = [f"_fk{i}_{j}" for j in range(len(rule.columns))]
            parent = (rule.parent.select(*[F.col(p).alias(k) for p, k in zip(rule.parent_columns, keys)])
                      .distinct().withColumn(f"_hit{i}", F.lit(True)))
            cond = F.lit(True)
            for c, k in zip(rule.columns, keys):
                cond = cond & (F.col(c) == F.col(k))
            set_cond = F.lit(True)
            for c in rule.columns:
                set_cond = set_cond & F.col(c).isNotNull()
            out = (out.join(parent, cond, "left")
                   .withColumn(flag, set_cond & F.col(f"_hit{i}").isNull())
                   .drop(*keys, f"_hit{i}"))
        else:
            raise ValueError(f"unknown rule kind {rule.kind!r}")
        flags.append(F.when(F.col(flag), F.lit(rule.name)))
    names = F.array_sort(F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull())))
    return out.withColumn(reasons_col, names.cast("array<string>")).drop(*[f"_bad{i}" for i in range(len(rules))])


def enforce(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (accepted, rejected-with-reasons)."""
    checked = with_reasons(df, rules)
    accepted = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0)
    return accepted, rejected


def product_rules(t: Tables) -> list[Rule]:
    """Check, not-null, key and foreign-key rules of the product table."""
    return [
        not_null("price_missing", "price"),
        check("price_not_positive", F.col("price") > 0),
        not_null("name_missing", "product_name"),
        foreign("unknown_category", ("category_id",), t.product_category),
        foreign("unknown_supplier", ("supplier_id",), t.suppliers),
        unique("duplicate_key", "product_id"),
    ]


def enforce_integrity(t: Tables) -> DataFrame:
    """One row per products row: accepted flag and every broken rule."""
    checked = with_reasons(t.products, product_rules(t))
    return checked.select("product_id", (F.size("reasons") == 0).alias("accepted"), "reasons")

