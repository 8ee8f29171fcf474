"""Check column expressions against Python's datetime results and expected strings."""

from datetime import UTC, datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo

import pyarrow as pa

from tests.compare import rows
from washline.clock import BUSINESS_ZONE
from washline.functions import dates
from washline.functions.identifiers import e164_number


def test_date_functions_handle_pre_epoch_timestamps_and_dst_transitions(spark):
    rng = Random(9)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    boundaries = [
        epoch,
        datetime(2018, 2, 18, 2, tzinfo=UTC),
        datetime(2018, 11, 4, 3, tzinfo=UTC),
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    timestamps += [
        epoch + timedelta(microseconds=rng.randrange(-(10**15), 2 * 10**15))
        for _ in range(2000)
    ]
    expected = []
    for timestamp in timestamps:
        utc = timestamp.replace(tzinfo=None)
        local = timestamp.astimezone(ZoneInfo(BUSINESS_ZONE))
        hour_start = utc.replace(minute=0, second=0, microsecond=0)
        iso_string = utc.isoformat(timespec="milliseconds") + "Z"
        expected.append(
            (
                iso_string,
                hour_start,
                local.date(),
                local.hour,
                (utc - timedelta(hours=3)).date(),
            )
        )
    functions = (
        dates.iso_text,
        dates.hour_start,
        dates.local_day,
        dates.local_hour,
        dates.registration_day,
    )
    actual_df = spark.createDataFrame(pa.table({"ts": timestamps})).select(
        *(function("ts").alias(function.__name__) for function in functions)
    )
    assert rows(actual_df) == sorted(expected)


def test_normalizes_phone_numbers_to_e164(spark):
    # Synthetic phone numbers. 55 is both the country code and an area code.
    expected = {
        "(11) 90000-0001": "+5511900000001",
        "0055 11 90000-0001": "+5511900000001",
        "+55 21 3000-0001": "+5521930000001",
        "(55) 90000-0001": "+5555900000001",
        "055 3000-0001": "+5555930000001",
        "+351 910 000 001": None,
        "00000000000": None,
    }
    phones_df = spark.createDataFrame(pa.table({"phone": list(expected)}))
    assert dict(rows(phones_df.select("phone", e164_number()))) == expected
