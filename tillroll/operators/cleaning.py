"""Cleaning of raw workbook lines into sales lines.

Order of the steps (it matters, and it is kept):

1. drop lines without a customer or without a date (``missing_keys``);
2. customer id to a whole number, truncated;
3. fill missing descriptions from the first described line of the same stock code;
4. keep positive quantities and prices (``positive_values``);
5. the exact quartile fence on quantity, then on price (``quantity_fence``, ``price_fence``);
6. line total, description title case, date parsing (``valid_dates``) and the date window
   (``date_window``); calendar parts;
7. drop lines identical in every output column but ``row_id`` (``identical_rows``);
8. order size class; keep the first line per customer, date and stock code (``key_dedup``).

"First" always means the smallest ``row_id`` (file order), never whatever row a task sees
first.  Lines are shuffled once by sale key and sorted there, so no task has to hold the lines of a
large file.  Only very frequent keys are reduced before the shuffle: a group of copies holding a third
of all rows costs one row per map task.  Dropped repeats are traced in the same way after one shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.functions import dates, money, text
from tillroll.operators.ranking import exact_quantiles

# Cleaning stages in order; each names the rows left after it, and the reason a line left.
STAGES = (
    "raw",
    "missing_keys",
    "positive_values",
    "quantity_fence",
    "price_fence",
    "valid_dates",
    "date_window",
    "identical_rows",
    "key_dedup",
)
DEFAULT_DESCRIPTION = "Unknown Product"
FENCE_WIDTH = 1.5

# Columns that decide whether two candidate lines are identical (the rest derive from them).
LINE_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
# Key of the final deduplication: one line per customer, sale time and stock code.
SALE_KEY = ("CustomerID", "InvoiceDate", "StockCode")
# Lines are counted in this many groups of sale keys, to find keys too frequent for one task.
KEY_GROUPS = 1 << 16
CROWDED_LINES = 1_000_000


@dataclass(frozen=True)
class Fence:
    """Inclusive interquartile fence [q1 − k·IQR, q3 + k·IQR] of one column."""

    column: str
    q1: float | None
    q3: float | None
    width: float = FENCE_WIDTH

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.width * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.width * (self.q3 - self.q1)

    def admits(self, c: Column) -> Column:
        if self.q1 is None:
            return F.lit(False)
        return c.between(F.lit(self.lower), F.lit(self.upper))

    def as_row(self) -> tuple:
        return (self.column, self.q1, self.q3, self.lower, self.upper)


def has_keys() -> Column:
    """Customer present, and date text present and not blank."""
    return F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & ~text.is_blank(F.col("InvoiceDate"))


def positive_values() -> Column:
    """Quantity and price strictly above zero; NULL fails."""
    return F.coalesce((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), F.lit(False))


def keyed_lines(raw: DataFrame) -> DataFrame:
    """Step 1 and 2: lines with a customer and a date, customer id truncated to a long."""
    return raw.where(has_keys()).withColumn("CustomerID", F.col("CustomerID").try_cast("long"))


def description_donors(keyed: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per stock code (and per value of ``within``), the description of its first described line.

    Equal descriptions are collapsed first, which needs no sorting of the lines.
    """
    return (
        keyed.where(F.col("Description").isNotNull() & F.col("StockCode").isNotNull())
        .groupBy("StockCode", *within, "Description")
        .agg(F.min("row_id").alias("_first"))
        .groupBy("StockCode", *within)
        .agg(F.min_by("Description", "_first").alias("_donor"))
    )


def fill_descriptions(
    keyed: DataFrame,
    default: str = DEFAULT_DESCRIPTION,
    within: tuple[str, ...] = (),
    donors: DataFrame | None = None,
) -> DataFrame:
    """Step 3: a missing description takes its stock code's donor, else ``default``.

    Only the lines that lack a description take part in the donor join, so the bulk of the
    table is never shuffled for it; the donor table is one row per stock code, by default of ``keyed``.
    """
    donors = description_donors(keyed, within) if donors is None else donors
    described = keyed.where(F.col("Description").isNotNull())
    missing = (
        keyed.where(F.col("Description").isNull())
        .join(donors, ["StockCode", *within], "left")
        .withColumn("Description", F.coalesce(F.col("_donor"), F.lit(default)))
        .drop("_donor")
    )
    return described.unionByName(missing)


def quartile_fence(values: DataFrame, column: str, width: float = FENCE_WIDTH, weight: str | None = None) -> Fence:
    """Exact interpolated quartiles of one column (two scalars reach the driver)."""
    row = exact_quantiles(values, column, [0.25, 0.75], weight).first()
    return Fence(column, row["q_0"], row["q_1"], width)


def with_sale_columns(df: DataFrame, *carry: str) -> DataFrame:
    """Line total, calendar parts and order size, in the clean table's column order, then ``carry``."""
    ts = F.col("InvoiceDate")
    total = F.col("Quantity") * F.col("UnitPrice")
    parts = dates.calendar_parts(ts)
    return df.select(
        "row_id",
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "InvoiceDate",
        "UnitPrice",
        "CustomerID",
        "Country",
        total.alias("TotalPrice"),
        *[c.alias(name) for name, c in parts.items()],
        money.order_size(total).alias("OrderSize"),
        *carry,
    )


def normalized(lines: DataFrame) -> DataFrame:
    return lines.withColumn("Description", text.normalize_description(F.col("Description")))


def first_per_sale_key(lines: DataFrame) -> DataFrame:
    """The line with the smallest ``row_id`` of every sale key."""
    rest = [c for c in lines.columns if c not in ("row_id", *SALE_KEY)]
    first = F.min(F.struct("row_id", *rest)).alias("_first")
    return lines.groupBy(*SALE_KEY).agg(first).select(*SALE_KEY, "_first.*")


def customer_code_group() -> Column:
    """A number below ``KEY_GROUPS`` that all lines of one sale key share."""
    return F.pmod(F.xxhash64("CustomerID", "StockCode"), F.lit(KEY_GROUPS))


def repeats_in_place(lines: DataFrame) -> DataFrame:
    """Both dedup rules over lines gathered by sale key: the dropped lines with ``reason, kept_row_id``.

    Identical lines share their sale key, so all lines move once, and then only those of repeated keys.
    """
    rest = [c for c in LINE_COLUMNS if c not in SALE_KEY]
    key, line = Window.partitionBy(*SALE_KEY), Window.partitionBy(*SALE_KEY, *rest)
    keyed = lines.withColumns({"_of_key": F.min("row_id").over(key), "_last": F.max("row_id").over(key)})
    repeated = normalized(keyed.where(F.col("_of_key") < F.col("_last")))
    marked = repeated.withColumn("_of_line", F.min("row_id").over(line))
    identical = F.col("row_id") != F.col("_of_line")
    return marked.where(F.col("row_id") != F.col("_of_key")).select(
        "row_id",
        "file_name",
        "sheet_row",
        F.when(identical, "identical_rows").otherwise("key_dedup").alias("reason"),
        F.when(identical, F.col("_of_line")).otherwise(F.col("_of_key")).alias("kept_row_id"),
    )


def repeats_by_matching(lines: DataFrame) -> DataFrame:
    """The same as :func:`repeats_in_place`, by joins with the groups, whose large partitions Spark can split."""

    def losers(rows: DataFrame, key: tuple[str, ...], reason: str) -> DataFrame:
        # Only groups with repeats matter; adaptive execution broadcasts them if they are small.
        groups = (
            rows.groupBy(*key)
            .agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(*[F.col(k).alias(f"_g_{k}") for k in key], "kept_row_id")
        )
        match = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in key]
        return (
            rows.join(groups, match)
            .where(F.col("row_id") != F.col("kept_row_id"))
            .select("row_id", "file_name", "sheet_row", F.lit(reason).alias("reason"), "kept_row_id")
        )

    named = normalized(lines)
    identical = losers(named, LINE_COLUMNS, "identical_rows")
    survivors = named.join(identical.select("row_id"), "row_id", "left_anti")
    return identical.unionByName(losers(survivors, SALE_KEY, "key_dedup"))


class CleaningRun:
    """One run of the cleaning job over a table of raw lines.

    ``raw`` must carry the raw columns with NaN already read as NULL
    (see :func:`tillroll.sources.tables.normalize_invoice_lines`).  The two fences are the
    only values computed eagerly; everything else stays a lazy plan.
    """

    def __init__(
        self,
        raw: DataFrame,
        as_of: dt.datetime | None = None,
        quantity_fence: Fence | None = None,
        price_fence: Fence | None = None,
        crowded: int = CROWDED_LINES,
    ):
        self.raw = raw
        self.crowded = crowded
        self.as_of = as_of or runtime.default_as_of()
        self._quantity_fence = quantity_fence
        self._price_fence = price_fence

    # -- fences ---------------------------------------------------------------------------
    def fence_input(self) -> DataFrame:
        """Rows the quartiles are taken from: keyed and positive (repeats and bad dates count)."""
        return self.raw.where(has_keys() & positive_values()).select("Quantity", "UnitPrice")

    @cached_property
    def fence_counts(self) -> DataFrame:
        """Rows of the fence input collapsed to (quantity, price, count), materialised once.

        Both fences are read from this small table, so the raw lines are scanned once for them.
        """
        runtime.ensure_checkpoint_dir(self.raw.sparkSession)
        counts = self.fence_input().groupBy("Quantity", "UnitPrice").agg(F.count(F.lit(1)).alias("_rows"))
        return counts.checkpoint(eager=True)

    @cached_property
    def quantity_fence(self) -> Fence:
        if self._quantity_fence is not None:
            return self._quantity_fence
        return quartile_fence(self.fence_counts, "Quantity", weight="_rows")

    @cached_property
    def price_fence(self) -> Fence:
        if self._price_fence is not None:
            return self._price_fence
        inside = self.fence_counts.where(self.quantity_fence.admits(F.col("Quantity")))
        return quartile_fence(inside, "UnitPrice", weight="_rows")

    # -- the cleaning chain ---------------------------------------------------------------
    def candidates(self, carry: tuple[str, ...] = ()) -> DataFrame:
        """Lines that pass every row-level rule (steps 1–6), before both dedup rules.

        Descriptions stay as typed; the rules that compare or return them normalise what they need.
        """
        lines = self.parsed_lines(carry)
        return lines.where(dates.in_window(F.col("InvoiceDate"), self.as_of))

    def parsed_lines(self, carry: tuple[str, ...] = (), fill: bool = True) -> DataFrame:
        """Lines inside both fences with their date parsed, which may be NULL or outside the window.

        Without ``fill`` missing descriptions stay NULL.
        """
        keyed = keyed_lines(self.raw)
        kept = (fill_descriptions(keyed) if fill else keyed).where(
            positive_values()
            & self.quantity_fence.admits(F.col("Quantity"))
            & self.price_fence.admits(F.col("UnitPrice"))
        )
        parsed = kept.withColumn("InvoiceDate", dates.parse_invoice_ts(F.col("InvoiceDate")))
        return parsed.select("row_id", *LINE_COLUMNS, *carry)

    def clean(self, candidates: DataFrame | None = None) -> DataFrame:
        """The clean sales lines: one row per surviving raw line, ``row_id`` kept.

        Identical lines share their sale key, so keeping the first line of each key drops them
        too, and only the lines that stay have their descriptions normalised.
        """
        if candidates is None:
            first = self.first_dated_lines(self.parsed_lines())
        else:
            first = self.first_lines(candidates.select("row_id", *LINE_COLUMNS))
        return with_sale_columns(normalized(first))

    def lines_to_load(self) -> DataFrame:
        """The clean lines as a load needs them: the raw columns, with descriptions still as typed.

        A load stores only the descriptions of new products, which :meth:`describe` completes.
        """
        return self.first_dated_lines(self.parsed_lines(fill=False))

    def describe(self, lines: DataFrame) -> DataFrame:
        """Fill and normalise the descriptions of a few ``lines`` as in the clean lines."""
        return normalized(fill_descriptions(lines, donors=description_donors(keyed_lines(self.raw))))

    @cached_property
    def crowded_groups(self) -> list[int]:
        """Groups of customers and codes with more lines than one task should sort; at most ``KEY_GROUPS``."""
        customers = self.raw.select(F.col("CustomerID").try_cast("long").alias("CustomerID"), "StockCode")
        sizes = customers.where(F.col("CustomerID").isNotNull()).groupBy(customer_code_group().alias("group")).count()
        return [r["group"] for r in sizes.where(F.col("count") > self.crowded).collect()]

    def first_dated_lines(self, lines: DataFrame) -> DataFrame:
        """The first line of every sale key whose date lies in the window.

        Lines of one key share their date.  Testing it before the shuffle would make Spark parse it three times.
        """
        dated = dates.in_window(F.col("InvoiceDate"), self.as_of)
        return self.first_lines(lines.withColumn("_dated", dated)).where("_dated").drop("_dated")

    def first_lines(self, lines: DataFrame) -> DataFrame:
        """The first line of every sale key, from one shuffle of the lines.

        Reducing lines before the shuffle would sort all that a task reads, and few share their key.
        It is done for crowded groups only, whose lines would otherwise meet in one task.
        """
        if self.crowded_groups:
            crowded = customer_code_group().isin(self.crowded_groups)
            lines = lines.where(~crowded).unionByName(first_per_sale_key(lines.where(crowded)))
        return first_per_sale_key(lines.repartition(*SALE_KEY))

    # -- tracing what was dropped ---------------------------------------------------------
    def row_reason(self, ts: Column | None = None) -> Column:
        """The row-level stage at which a raw line leaves, NULL if it reaches the dedup rules.

        ``ts`` is the parsed sale time when the caller has it as a column already.
        """
        ts = ts if ts is not None else dates.parse_invoice_ts(F.col("InvoiceDate"))
        return (
            F.when(~has_keys(), "missing_keys")
            .when(~positive_values(), "positive_values")
            .when(~F.coalesce(self.quantity_fence.admits(F.col("Quantity")), F.lit(False)), "quantity_fence")
            .when(~F.coalesce(self.price_fence.admits(F.col("UnitPrice")), F.lit(False)), "price_fence")
            .when(ts.isNull(), "valid_dates")
            .when(~dates.in_window(ts, self.as_of), "date_window")
        )

    def dedup_losses(self, candidates: DataFrame | None = None, crowded: int = CROWDED_LINES) -> DataFrame:
        """Lines removed by the two dedup rules: row_id, file_name, sheet_row, reason, kept_row_id.

        The candidate lines are read twice, so unless given they are checkpointed once rather than
        recomputed from the raw table.  Sale keys are counted in groups first; the lines of groups
        with more than ``crowded`` lines would overload one task and are matched by joins.
        """
        if candidates is not None:
            cand = candidates
        else:
            runtime.ensure_checkpoint_dir(self.raw.sparkSession)
            cand = self.candidates(carry=("file_name", "sheet_row")).checkpoint(eager=True)
        group = F.pmod(F.xxhash64(*SALE_KEY), F.lit(KEY_GROUPS))
        sizes = cand.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("lines"))
        full = [r["group"] for r in sizes.where(F.col("lines") > crowded).collect()]  # at most KEY_GROUPS
        if not full:
            return repeats_in_place(cand)
        return repeats_in_place(cand.where(~group.isin(full))).unionByName(repeats_by_matching(cand.where(group.isin(full))))

    def rejected(self, candidates: DataFrame | None = None) -> DataFrame:
        """Every raw line the job drops, with the first rule that dropped it."""
        # The date is parsed once in its own projection and then tested twice.
        parsed = self.raw.withColumn("_ts", dates.parse_invoice_ts(F.col("InvoiceDate")))
        row_level = parsed.select(
            "row_id", "file_name", "sheet_row", self.row_reason(F.col("_ts")).alias("reason")
        ).where(F.col("reason").isNotNull())
        dedup = self.dedup_losses(candidates).select("row_id", "file_name", "sheet_row", "reason")
        return row_level.unionByName(dedup)

    def funnel(self, rejected: DataFrame | None = None) -> DataFrame:
        """Rows left after each stage, from the raw count and the drops per reason.

        Without a written reject table the drops are counted directly: row-level reasons in one
        aggregation over the raw lines, and each dedup rule as the difference between the rows
        before it and its groups, so no line is matched back to its group.
        """
        spark = self.raw.sparkSession
        stage_order = spark.createDataFrame(list(enumerate(STAGES)), "stage_idx int, stage string")
        if rejected is not None:
            drops = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("dropped"))
        else:
            parsed = self.raw.withColumn("_ts", dates.parse_invoice_ts(F.col("InvoiceDate")))
            by_reason = parsed.groupBy(self.row_reason(F.col("_ts")).alias("reason")).agg(
                F.count(F.lit(1)).alias("dropped")
            )
            distinct_lines = normalized(self.candidates()).groupBy(*LINE_COLUMNS).agg(F.min("row_id").alias("row_id"))
            n_distinct = distinct_lines.agg(F.count(F.lit(1)).alias("_d1"))
            n_final = distinct_lines.groupBy(*SALE_KEY).agg(F.count(F.lit(1))).agg(F.count(F.lit(1)).alias("_d2"))
            n_cand = by_reason.where(F.col("reason").isNull()).agg(F.coalesce(F.sum("dropped"), F.lit(0)).alias("_c"))
            counts = n_cand.crossJoin(n_distinct).crossJoin(n_final)
            dedup = counts.select(
                F.explode(
                    F.array(
                        F.struct(F.lit("identical_rows").alias("reason"), (F.col("_c") - F.col("_d1")).alias("dropped")),
                        F.struct(F.lit("key_dedup").alias("reason"), (F.col("_d1") - F.col("_d2")).alias("dropped")),
                    )
                ).alias("_r")
            ).select("_r.reason", "_r.dropped")
            drops = by_reason.where(F.col("reason").isNotNull()).unionByName(dedup)
        drops = drops.join(F.broadcast(stage_order.withColumnRenamed("stage", "reason")), "reason").select(
            F.col("stage_idx").alias("drop_idx"), "dropped"
        )
        raw_rows = self.raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        grid = stage_order.crossJoin(F.broadcast(raw_rows)).join(
            F.broadcast(drops), F.col("drop_idx") <= F.col("stage_idx"), "left"
        )
        return (
            grid.groupBy("stage_idx", "stage", "raw_rows")
            .agg(F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped"))
            .select("stage", (F.col("raw_rows") - F.col("dropped")).cast("long").alias("rows"), "stage_idx")
            .orderBy("stage_idx")
            .drop("stage_idx")
        )

    def fences_frame(self) -> DataFrame:
        spark = self.raw.sparkSession
        return spark.createDataFrame(
            [self.quantity_fence.as_row(), self.price_fence.as_row()],
            "column_name string, q1 double, q3 double, lower double, upper double",
        )
