"""Day parsing for text dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day is year-month-day with a four-digit year and one- or two-digit month
# and day; nothing else (no spaces, no other separators) is accepted.
DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_day(text: Column) -> Column:
    """The date written in ``text``, or NULL when it is not a real calendar day.

    ``2014-03-07`` and ``2014-3-7`` parse; ``2014-02-30``, ``unknown``,
    ``12/07/2013``, blanks and NULL give NULL. Parsing is strict, so a day
    that does not exist in the calendar never rolls over to the next month.
    """
    return F.try_to_date(F.when(text.rlike(DAY_SHAPE), text), "yyyy-M-d")
