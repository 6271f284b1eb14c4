"""Rating scale and fallback values for missing data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_STARS = 1
MAX_STARS = 5

# Integer ratings can be packed into the low bits of a sort key.
STAR_BITS = MAX_STARS.bit_length()
STAR_MASK = (1 << STAR_BITS) - 1

# Fallback mean for a user or movie without ratings, and fallback score when a profile has no signal for a movie.
NEUTRAL_STARS = 3.0

# Fallback global mean when there are no ratings at all.
DEFAULT_MEAN = 3.5


def is_valid_rating(stars: Column) -> Column:
    return stars.between(MIN_STARS, MAX_STARS)


def clip_to_scale(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(float(MIN_STARS))), F.lit(float(MAX_STARS)))
