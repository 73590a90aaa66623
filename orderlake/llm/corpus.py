"""Production settings and the steps that use a corpus's auxiliary tables, shared by queries and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import flag_contaminated
from orderlake.llm.mixing import Mixture, fit_domain_classifier, mix_domains
from orderlake.llm.sampling import labelled_sample
from orderlake.llm.token_store import read_tokens, write_tokens
from orderlake.llm.tokenizing import Vocabulary
from orderlake.llm.toxicity import fit_toxicity_model, classify_toxicity
from orderlake.operators.checkpoints import new_shared_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Target token share for high-quality text in each language, and for all low-quality text combined.
DOMAIN_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.11, "low_quality": 0.02}


@dataclass(frozen=True)
class Corpus:
    """A folder of ``<name>.parquet`` tables. Models are trained on its labelled documents and can score others."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def vocabulary(self) -> Vocabulary:
        """The tokenizer vocabulary, loaded from ``TOKENIZER_DIR``."""
        return Vocabulary.load(TOKENIZER)

    @staticmethod
    def held_out() -> Column:
        """Return a predicate for the 20% holdout set, whose toxicity labels are reserved for evaluation."""
        return F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    def toxicity(self, documents: DataFrame) -> DataFrame:
        """Score and classify toxicity using a network and thresholds fitted without the held-out labels."""
        labels = self.table("labels").filter(~self.held_out())
        return classify_toxicity(
            documents, fit_toxicity_model(self.table("documents"), labels), labels
        )

    def leaks(self, documents: DataFrame) -> DataFrame:
        """Flag documents that overlap the benchmark."""
        return flag_contaminated(documents, self.table("benchmark"))

    def mixture(
        self, documents: DataFrame, max_rows: int = 6_000, max_bytes: int = 64 << 20
    ) -> Mixture:
        """Compute sampling rates that match ``DOMAIN_WEIGHTS`` without repeating documents.

        ``max_rows`` and ``max_bytes`` limit the domain classifier's training sample.
        """
        labels = self.table("labels").select("doc_id", "quality").dropna()
        sample = labelled_sample(
            self.table("documents").select("doc_id", "text", "lang"),
            labels,
            max_rows,
            max_bytes,
        )
        domain = F.when(F.col("quality") == 1, F.col("lang")).otherwise("low_quality")
        return mix_domains(
            documents,
            fit_domain_classifier(sample.withColumn("domain", domain), max_rows),
            DOMAIN_WEIGHTS,
        )

    def store_tokens(
        self, documents: DataFrame, folder: str | None = None
    ) -> DataFrame:
        """Write a token store (in the shared folder by default) and read back a summary of each stored document."""
        store = write_tokens(
            documents,
            self.vocabulary,
            folder or new_shared_path(self.spark, "tokens"),
            END_ID,
        )
        stored = read_tokens(self.spark, store.folder)
        return stored.select(
            "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
        )
