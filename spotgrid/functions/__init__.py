"""Column expressions shared by the operators (all built-in, JVM-side)."""

from spotgrid.functions.calendar import (
    date_of, day_type, hour_of, is_weekend, weekday_name)
from spotgrid.functions.prices import (
    clean_price, exact_mean, percent, round_half_even)
