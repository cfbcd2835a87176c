"""Column expressions built only from Spark's built-in functions."""

from fleetlens.functions.install_time import (
    ZONE_OFFSET_HOURS,
    install_time_reason,
    install_time_utc,
    parse_install_time,
    wall_clock_install_time,
)
from fleetlens.functions.keys import host_name, month_bucket, package_doc_id
from fleetlens.functions.rounding import round_half_even_2, share_pct

__all__ = [
    "ZONE_OFFSET_HOURS", "install_time_reason", "install_time_utc", "parse_install_time",
    "wall_clock_install_time", "host_name", "month_bucket", "package_doc_id",
    "round_half_even_2", "share_pct",
]
