"""tallyclock: time-and-attendance analytics for a whole workforce on Spark.

Clock-in and clock-out punches for every person are validated, turned into
shifts, and summarised into daily and weekly reports, status answers and
timesheets, all as DataFrame plans that Spark partitions and shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
