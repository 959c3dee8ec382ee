"""Calendar buckets, report date ranges and timestamp formats.

Review timestamps are timezone-naive. Nothing here converts them to instants, so results are
independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    next_day,
    regexp_extract,
    substring_index,
    to_date,
    try_to_date,
    when,
    year,
)

# "day", "week" or "month", or a column that holds one of them for each row.
Period = str | Column

# Default report lookback for each period.
DEFAULT_DAYS = 30
DEFAULT_WEEKS = 12
DEFAULT_MONTHS = 6

# By default, a report also includes this many days after its end date.
END_SLACK_DAYS = 1

# The refresh marker's offset from the fetch time, and its date format.
REFRESH_OFFSET_HOURS = 7
REFRESH_DATE_FORMAT = "EEEE, MMMM dd yyyy"

_FORMATTED_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}(-[0-9]{2}){2}[ T][0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,9})?\z"
)


def time_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal; plain `F.lit` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp; return null for anything else."""
    return when(text.rlike(_FORMATTED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Like `parse_time`, but also accept a `T` separator and fractional seconds."""
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(moment: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`, truncating fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def format_refresh_time(
    moment: Column, offset_hours: int = REFRESH_OFFSET_HOURS
) -> Column:
    """The time on the readers' clock, in words: `Monday, March 04 2024 at 07:08:09`."""
    local_time = moment + make_dt_interval(hours=lit(offset_hours))
    date_text = date_format(to_date(local_time), REFRESH_DATE_FORMAT)
    return concat(
        date_text, lit(" at "), substring_index(format_time(local_time), " ", -1)
    )


def parse_refresh_time(
    text: Column, offset_hours: int = REFRESH_OFFSET_HOURS
) -> Column:
    """Parse `format_refresh_time` output to second precision; return null for other text."""
    day = try_to_date(
        regexp_extract(text, r", (\w+ \d\d \d{4}) at ", 1), "MMMM dd yyyy"
    )
    local_time = parse_time(
        concat(day.cast("string"), lit(" "), substring_index(text, " ", -1))
    )
    return local_time - make_dt_interval(hours=lit(offset_hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(to_date(moment)) + make_dt_interval(hours=hour(moment))


def start_of_day(day: Column) -> Column:
    """Return the timestamp at 00:00:00 on the given date."""
    return day.cast("timestamp_ntz")


def month_number(day: Column) -> Column:
    """Return a month index for a date or timestamp that is continuous across years."""
    return year(day) * 12 + F.month(day)


def date_bucket(day: Column, period: Period) -> Column:
    """Return the period end date: the day itself, its week's Sunday or its month's last day."""
    return _by_period(period, day, next_day(day - 1, "SUN"), F.last_day(day))


def buckets_between(start: Column, end: Column, period: Period) -> Column:
    """Return the number of periods from the `start` bucket to the `end` bucket."""
    days = datediff(end, start)
    months = month_number(end) - month_number(start)
    return _by_period(period, days, (days / 7).cast("int"), months)


def shift_bucket(bucket: Column, offset: Column, period: Period) -> Column:
    """Shift a bucket forward by `offset` periods."""
    month_end = F.last_day(add_months(bucket, offset))
    return _by_period(period, bucket + offset, bucket + offset * 7, month_end)


def default_start(today: Column, period: Period) -> Column:
    """Return the default report start date for the period."""
    monthly_start = add_months(today, -DEFAULT_MONTHS)
    return _by_period(
        period, today - DEFAULT_DAYS, today - 7 * DEFAULT_WEEKS, monthly_start
    )


def _by_period(period: Period, day: Column, week: Column, month: Column) -> Column:
    if isinstance(period, str):
        return {"day": day, "week": week, "month": month}[period]
    return when(period == "day", day).when(period == "week", week).otherwise(month)


def day_bounds(first_day: Column, last_day: Column) -> tuple[Column, Column]:
    """Return inclusive timestamp bounds: 00:00:00 on `first_day` and 23:59:59 on `last_day`."""
    return start_of_day(first_day), start_of_day(last_day) + expr(
        "INTERVAL '23:59:59' HOUR TO SECOND"
    )


def closing_day(moment: Column) -> Column:
    """Return the earliest `last_day` for which `day_bounds` includes the timestamp.

    This is the timestamp's own date, or the next if it falls a fraction of a second after 23:59:59.
    """
    return to_date(moment + expr("INTERVAL '0.999999' SECOND"))
