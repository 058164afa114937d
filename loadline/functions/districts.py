"""Extract city districts from free-text addresses and derive each courier's coverage."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from loadline.functions.basics import ColumnOrName, column, null_if_empty, or_else
from loadline.functions.vocabulary import DISTRICT_SUFFIX, OTHER_DISTRICT

DistrictRule = Callable[[ColumnOrName], Column]

_LEADING_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+"
_DISTRICT_WORD = rf"(?U)(?<!\S)\S+{DISTRICT_SUFFIX}(?!\S)"


def district_of(address: ColumnOrName) -> Column:
    """Extract the district as the service does: the first 구 and the text since the previous space.

    The first 구 matches even mid-word, so "대구광역시 중구" yields 대구. Coverage lists
    depend on this rule; ``whole_word_district`` is the stricter alternative.
    """
    stem = substring_index(substring_index(address, DISTRICT_SUFFIX, 1), " ", -1)
    name = concat(regexp_replace(stem, _LEADING_WHITESPACE, ""), lit(DISTRICT_SUFFIX))
    # The result is non-nullable, so Spark does not reparse the address in a pre-join null filter.
    return or_else(
        when(column(address).contains(DISTRICT_SUFFIX), name), OTHER_DISTRICT
    )


def whole_word_district(address: ColumnOrName) -> Column:
    """Extract the first word of two or more characters that ends in 구."""
    return or_else(
        null_if_empty(regexp_extract(address, _DISTRICT_WORD, 0)), OTHER_DISTRICT
    )


def covered_districts(
    roster_regions: ColumnOrName,
    profile_regions: ColumnOrName,
    residence: ColumnOrName,
    district_rule: DistrictRule = district_of,
) -> Column:
    """Return a courier's districts in priority order: roster, profile, then home district."""
    home_district = array_remove(array(district_rule(residence)), OTHER_DISTRICT)
    region_arrays = (
        coalesce(regions, array()) for regions in (roster_regions, profile_regions)
    )
    # array_except keeps first occurrences in order, so one call removes duplicates and nulls.
    return array_except(
        concat(*region_arrays, home_district), array(lit(None).cast("string"))
    )
