"""Epoch-aligned time buckets and UTC formatting, independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def floor_div(dividend: str, divisor: int | str) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV {divisor})"


def bucket_number(ts: str, width_s: int | str) -> str:
    """Return the index of the `width_s`-second bucket containing `ts`, counted from the epoch."""
    return floor_div(f"unix_seconds({ts})", width_s)


def bucket_end(ts: str, width_s: int | str) -> str:
    """Return the exclusive end of the bucket containing `ts`. Buckets are half-open intervals: [start, end)."""
    return f"timestamp_seconds(({bucket_number(ts, width_s)} + 1) * {width_s})"


def micros_between(start_ts: str, end_ts: str) -> str:
    """Return the number of microseconds from `start_ts` to `end_ts`."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}))"


def utc_day(ts: str) -> str:
    """Return the UTC date of `ts`."""
    return f"date_from_unix_date(CAST({bucket_number(ts, SECONDS_PER_DAY)} AS INT))"


def format_utc_timestamp(ts: str) -> str:
    """ISO text such as 2025-03-04T05:06:07.089Z, without a fraction on whole seconds."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"concat(replace(CAST({utc_ntz} AS STRING), ' ', 'T'), 'Z')"
