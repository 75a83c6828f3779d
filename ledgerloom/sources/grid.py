"""Operations on decoded sheet grids: one row per sheet row with its cell texts.

A grid has columns ``source_file, sheet, row_no, cells array<string>``. Headers are
attached to data rows by an equi-join on (source_file, sheet): the header side holds
one row per sheet, so adaptive execution broadcasts it when its measured size is
small and otherwise sort-merge joins; a sheet's rows are bounded by the workbook row
limit, so no join key can outgrow one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import specs
from ledgerloom.functions.cleaning import na_tokens_to_null

SHEET_KEYS = ("source_file", "sheet")


def cell(p: int | Column, cells: str = "cells") -> Column:
    """Cell at 0-based position ``p``; NULL when the row is shorter."""
    return F.get(F.col(cells), p)


def header_rows(grid: DataFrame, header_row: int, sheet: str | None = None) -> DataFrame:
    """One row per sheet: (source_file, sheet, header array)."""
    rows = grid.where(F.col("row_no") == header_row)
    if sheet is not None:
        rows = rows.where(F.col("sheet") == sheet)
    return rows.select(*SHEET_KEYS, F.col("cells").alias("header"))


def data_rows(grid: DataFrame, header_row: int, sheet: str | None = None,
              how: str = "inner") -> DataFrame:
    """Rows below the header, each carrying its sheet's header array."""
    rows = grid.where(F.col("row_no") > header_row)
    if sheet is not None:
        rows = rows.where(F.col("sheet") == sheet)
    return rows.join(header_rows(grid, header_row, sheet), list(SHEET_KEYS), how)


def budget_data(grid: DataFrame) -> DataFrame:
    """Data rows of the wide budget sheet without their header."""
    return grid.where((F.col("row_no") > specs.BUDGET_HEADER_ROW) & (F.col("sheet") == specs.BUDGET_SHEET))


def budget_rows(grid: DataFrame, sheet: str = specs.BUDGET_SHEET,
                header_row: int = specs.BUDGET_HEADER_ROW) -> DataFrame:
    """Data rows of the wide budget sheet (header on row 3), header attached.

    A data row whose sheet has no header row still counts, with a NULL header.
    """
    return data_rows(grid, header_row, sheet, how="left")


def header_positions(grid: DataFrame, header_row: int, names: dict[str, str],
                     sheet: str | None = None) -> DataFrame:
    """Per sheet: the 0-based position of the leftmost header cell equal to each name
    (-1 when absent) as ``pos_<key>``, plus ``complete`` (every name present).

    Computed once per sheet on its header row, so data rows only index their cells.
    """
    headers = header_rows(grid, header_row, sheet)
    pos = {key: (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int")
           for key, name in names.items()}
    complete = F.lit(True)
    for key, name in names.items():
        complete = complete & F.coalesce(F.array_contains(F.col("header"), F.lit(name)), F.lit(False))
    return headers.select(*SHEET_KEYS, *[p.alias(f"pos_{k}") for k, p in pos.items()],
                          complete.alias("complete"))


def column_by_header(name: str, header: str = "header", cells: str = "cells") -> Column:
    """Cell under the leftmost header cell equal to ``name`` (exact); NULL if absent."""
    pos = F.array_position(F.col(header), F.lit(name))
    return F.when(pos > 0, F.get(F.col(cells), (pos - 1).cast("int")))


def text_scan(grid: DataFrame, tokens: tuple[str, ...] = specs.NA_TOKENS) -> DataFrame:
    """Every cell as text, with missing-value tokens turned into NULL."""
    return grid.select("source_file", "sheet", "row_no",
                       na_tokens_to_null("cells", tokens).alias("cells"))


def promote_header(grid: DataFrame, header_row: int = specs.BUDGET_HEADER_ROW) -> DataFrame:
    """Long form of every sheet: one row per data row and header position."""
    rows = data_rows(grid, header_row)
    return rows.select(
        "source_file", "sheet", "row_no",
        F.posexplode("header").alias("position", "header"),
        "cells",
    ).select(
        "source_file", "sheet", "row_no", F.col("position").cast("int").alias("position"),
        "header", F.get(F.col("cells"), F.col("position")).alias("value"),
    )


def header_probe(grids: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Header cells of every sheet of several grids, without touching data rows.

    ``grids`` maps a grid label to (grid, header row number).
    """
    frames = []
    for label, (grid, header_row) in grids.items():
        frames.append(
            header_rows(grid, header_row).select(
                F.lit(label).alias("grid"), *SHEET_KEYS,
                F.posexplode("header").alias("position", "header"))
            .select("grid", *SHEET_KEYS, F.col("position").cast("int").alias("position"),
                    "header"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lines_by_header(grid: DataFrame, header_row: int, headers: dict[str, str],
                    tokens: tuple[str, ...] = specs.NA_TOKENS) -> DataFrame:
    """Rows below the header as named text columns: source_file, row_no and, for each
    name in ``headers``, the cell under the leftmost header cell equal to its text.

    A column is NULL where the sheet lacks its header or the row is shorter, and
    missing-value tokens become NULL; other text stays as it is. Blank rows stay. The
    query fails on a sheet that has none of the headers, as it is no sheet of this kind.
    """
    positions = header_positions(grid, header_row, headers).drop("complete")
    found = F.greatest(*[F.col(f"pos_{name}") for name in headers]) >= 0
    refusal = F.raise_error(F.concat(F.lit("none of the expected headers in sheet "), "sheet", F.lit(" of "), "source_file"))
    # One row for each sheet, so the wide data rows stay where they are read.
    rows = (grid.where(F.col("row_no") > header_row).join(F.broadcast(positions), list(SHEET_KEYS), "left")
            .where(F.when(found, True).otherwise(refusal.cast("boolean"))))
    picked = rows.select("source_file", "row_no", *[cell(F.col(f"pos_{name}")).alias(name) for name in headers])
    return picked.withColumns({name: F.when(~F.col(name).isin(*tokens), F.col(name)) for name in headers})


def budget_sheet_lines(grid: DataFrame) -> DataFrame:
    """Decoded long budget sheets as the rows that the expense refresh takes."""
    return lines_by_header(grid, specs.EXPENSE_SHEET_HEADER_ROW, specs.EXPENSE_SHEET_HEADERS)


def ledger_sheet_lines(grid: DataFrame) -> DataFrame:
    """Decoded general-ledger sheets as the export lines that the ledger load takes."""
    return lines_by_header(grid, specs.LEDGER_HEADER_ROW, specs.LEDGER_HEADERS)


def require_columns(grid: DataFrame, required: tuple[str, ...],
                    header_row: int = specs.MONTHLY_HEADER_ROW) -> DataFrame:
    """Per sheet with a header row: the required headers it lacks, in required order."""
    wanted = F.array(*[F.lit(h) for h in required])
    missing = F.filter(wanted, lambda h: ~F.coalesce(F.array_contains(F.col("header"), h), F.lit(False)))
    return header_rows(grid, header_row).select(
        *SHEET_KEYS, missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def row_range(df: DataFrame, first_row: int, last_row: int) -> DataFrame:
    """Rows with first_row <= row_no <= last_row (pushed down to the Parquet scan)."""
    return df.where(F.col("row_no").between(first_row, last_row))


def select_positions(rows: DataFrame, positions: tuple[int, ...]) -> DataFrame:
    """Pick cells by position into one array, NULL where a row is shorter."""
    return rows.select("source_file", "row_no",
                       F.array(*[cell(p) for p in positions]).alias("picked"))
