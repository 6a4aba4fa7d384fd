"""Training corpus configuration: tokenizer, filter thresholds and target mixture weights."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tiffin.llm.mixing import MixtureConfig

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

TOXICITY_THRESHOLD = 0.7
# Keep a document if one language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5

# Curated sources by domain. All other sources map to "web".
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedias": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 50, "books": 20, "news": 18, "encyclopedias": 12}
LANGUAGE_WEIGHTS = {"en": 55, "fr": 15, "de": 15, "es": 15}

# Sources are weighted equally within each domain and language.
MIXTURE_WEIGHTS = {(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()} | {
    (domain, language): weight
    for domain in DOMAIN_WEIGHTS
    for language, weight in LANGUAGE_WEIGHTS.items()
}
MULTI_EPOCH_MIXTURE = MixtureConfig(MIXTURE_WEIGHTS, share=1.0, max_epochs=2)
SINGLE_EPOCH_MIXTURE = MixtureConfig(MIXTURE_WEIGHTS, share=0.7, max_epochs=1)


def map_source_to_domain(source_col: str) -> Column:
    domain_cases = (
        when(col(source_col).isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return coalesce(*domain_cases, lit("web"))
