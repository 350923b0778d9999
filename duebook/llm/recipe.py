"""Production configuration shared by the corpus pipeline and its audits."""

from pyspark.sql import DataFrame

from duebook.functions.expressions import null_safe_flag
from duebook.llm.corpus import fold_index
from duebook.llm.mixing import Mixture, round_robin_weights
from duebook.llm.quality import QualityModel
from duebook.llm.secret_scan import SecretScanner, bootstrap_samples
from duebook.llm.url_filter import ALLOW, BLOCK, DEFAULT_VOCABULARY, Rule, Vocabulary

# Holdout set for evaluating the classifier. These documents' labels are never used in training.
QUALITY_HELD_OUT = null_safe_flag(f"{fold_index(5)} = 0")

MIX_BUDGET = 1.5
MIX_WEIGHTS = (5, 2, 1)
MIX_MAX_REPEATS = 2

SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Extends the default vocabulary to advertising, tracking and adult sites. A category term needs
# another match to block a URL. Campaign tags like "utm" are excluded because legitimate pages use
# them. Rating markers like "x" also appear in sizes and versions, so they have the lowest weight.
URL_VOCABULARY = Vocabulary(
    strict=(
        *DEFAULT_VOCABULARY.strict,
        *("adclick", "adserver", "adserving", "adtracker", "clicktracker", "popunder"),
        *(
            "camgirl",
            "camgirls",
            "pornstar",
            "pornstars",
            "sexcam",
            "sexcams",
            "sexchat",
        ),
    ),
    soft={
        **DEFAULT_VOCABULARY.soft,
        **dict.fromkeys(
            ("adnetwork", "ads", "adtech", "advert", "adverts", "adware"), 1.0
        ),
        **dict.fromkeys(
            ("advertising", "affiliate", "banner", "banners", "popup"), 0.5
        ),
        **dict.fromkeys(("clickthrough", "remarketing", "retargeting"), 1.0),
        **dict.fromkeys(("beacon", "click", "clicks", "impression", "pixel"), 0.5),
        **dict.fromkeys(("telemetry", "track", "tracker", "trackers", "tracking"), 0.5),
        **dict.fromkeys(("adult", "bdsm", "erotic", "erotica", "fetish", "nsfw"), 1.25),
        **dict.fromkeys(("escorts", "hookup", "nudes", "striptease", "swingers"), 1.0),
        **dict.fromkeys(("babes", "hardcore", "naked", "sexy", "uncensored"), 0.5),
        **dict.fromkeys(("18+", "x", "xx"), 0.25),
    },
)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return QualityModel.fit(docs, labels.where(f"NOT {QUALITY_HELD_OUT}"))


def fit_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on samples bootstrapped from the corpus."""
    return SecretScanner.fit(bootstrap_samples(docs))


def plan_mixture(docs: DataFrame) -> Mixture:
    """Plan the training data mixture for ``MIX_BUDGET``."""
    return Mixture.plan(
        docs, round_robin_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_REPEATS
    )
