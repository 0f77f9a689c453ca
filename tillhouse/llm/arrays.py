"""Column expressions for arrays that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine`` in O(log n) passes, doubling the offset on each pass."""

    def scan_step(acc: Column, power: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - offset)), x)
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def cumulative_sums(values: Column) -> Column:
    return running(values, lambda current, previous: current + previous)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``[start, end)`` span, with offsets in code points.

    ``substring`` would rescan the text from the start for every span. Fixed-width UTF-32 allows random access.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        code_points = F.substr(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), code_points), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
