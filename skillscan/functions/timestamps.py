"""ISO-8601 creation times of landed postings, read as UTC wall-clock time.

The conversion never depends on the session time zone: the wall-clock part is
parsed as TIMESTAMP_NTZ and the written offset is subtracted, so
'2026-03-02T03:00:00+02:00', '2026-03-02T01:00:00Z' and '2026-03-02 01:00:00'
all give 2026-03-02 01:00:00.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or a space, time, optional fraction, optional 'Z' or +hh:mm offset of less than a day.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$"


def is_iso_datetime(text: Column) -> Column:
    return text.rlike(ISO_DATETIME)


def iso_to_utc(text: Column) -> Column:
    """UTC TIMESTAMP_NTZ of an ISO-8601 text; NULL when the text is not one."""
    date = F.regexp_extract(text, ISO_DATETIME, 1)
    time = F.regexp_extract(text, ISO_DATETIME, 2)
    fraction = F.substring(F.regexp_extract(text, ISO_DATETIME, 3), 1, 7)
    zone = F.regexp_extract(text, ISO_DATETIME, 4)
    wall = F.concat(date, F.lit(" "), time, fraction).try_cast("timestamp_ntz")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    return F.when(is_iso_datetime(text), wall - F.make_dt_interval(mins=minutes))
