"""Domain constants and default model settings."""

from dataclasses import dataclass

# Maps each questionnaire menu code to its cuisine.
CUISINES = {
    "1": "american",
    "2": "asian",
    "3": "italian",
    "4": "mexican",
    "5": "barbecue",
    "6": "indian",
    "7": "african",
    "8": "greek",
    "9": "french",
    "10": "german",
    "11": "thai",
    "12": "middle-eastern",
}

# Catalog labels allowed for each cooking-time answer. Any other answer applies no filter.
COOK_TIME_LABELS = {
    1: ("30-minutes-or-less",),
    2: ("30-minutes-or-less", "60-minutes-or-less"),
}

# The spice answer that excludes spicy recipes, and the only catalog label it allows.
NO_SPICE_ANSWER = 2
MILD_LABEL = "not spicy"

# Number of candidates ranked per user type before filtering, and number of recommendations shown.
CANDIDATES_BY_KIND = {"new": 50, "returning": 20}
RECOMMENDATION_COUNT = 20

# Number of nearest neighbours returned per recipe or user.
NEIGHBOUR_COUNT = 10

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 1
MAX_RATING = 5
MIN_LIKED_RATING = 4

# Minimum number of ratings for a recipe to be included in training.
MIN_REVIEWS = 5

# Legacy user id that used to be assigned to every new user.
SHARED_NEW_USER_ID = 7

TRAIN_FRACTION = 0.8
REGULARISATION = 0.15
SEED = 42

# Maps each side of the rating matrix to its key column in the rating log.
SIDE_KEYS = {"user": "user_id", "recipe": "recipe_id"}


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters of the matrix factorisation model.

    ``reg`` is scaled by each user's or recipe's rating count. With ``implicit``, ratings are
    treated as implicit feedback with confidence ``1 + alpha * rating``, and unobserved pairs
    are treated as low-confidence negatives.
    """

    rank: int = 5
    iterations: int = 20
    reg: float = REGULARISATION
    nonnegative: bool = True
    implicit: bool = False
    alpha: float = 10.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")


DEFAULT_MODEL = ModelSettings()
