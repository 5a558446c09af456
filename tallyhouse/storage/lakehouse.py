"""The lakehouse's medallion layers and its three main tables."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.storage.catalog import ensure_namespace
from tallyhouse.storage.files import Location
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.scratch import scratch_location
from tallyhouse.storage.table import Table

LAYERS = ("bronze", "silver", "gold")

# With densely assigned ids, a block holds a few gigabytes of posts or votes.
POST_IDS_PER_BLOCK = 1 << 22
VOTE_IDS_PER_BLOCK = 1 << 27


class Lakehouse:
    """A lakehouse with ``bronze``, ``silver``, ``gold``, ``quarantine`` and ``models`` folders under ``root``.

    Tables are registered under SQL names such as ``silver.posts``. ``namespace_prefix`` isolates lakehouses that
    share a catalog. ``layer_paths`` overrides individual layer locations, for example to use one bucket per layer.
    ``ids_per_block`` sets the block size for "posts" or "votes": smaller blocks mean cheaper merges but more folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace_prefix: str = "",
        layer_paths: Mapping[str, str] | None = None,
        ids_per_block: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.ids_per_block = {
            "posts": POST_IDS_PER_BLOCK,
            "votes": VOTE_IDS_PER_BLOCK,
            **(ids_per_block or {}),
        }
        self.root = Location(spark, root).absolute()
        self._layers = {layer: self.root / layer for layer in LAYERS}
        for layer, path in (layer_paths or {}).items():
            if layer not in LAYERS:
                raise ValueError(f"the layers are {', '.join(LAYERS)}, not {layer}")
            self._layers[layer] = Location(spark, path).absolute()
        self.bronze, self.silver, self.gold = self._layers.values()
        self.quarantine = self.root / "quarantine"
        self.models = self.root / "models"
        self.stream_progress = self.root / "stream_progress"
        self._namespace_prefix = namespace_prefix
        self._ensured_layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Return a new, empty lakehouse in the session's shared scratch folder."""
        return cls(
            spark,
            scratch_location(spark, "lakehouse").path,
            f"scratch_{uuid4().hex[:12]}_",
        )

    def prepare(self) -> None:
        """Create the three layers if they do not exist."""
        self.bronze.make_folder()
        self.namespace("silver")
        self.namespace("gold")

    def namespace(self, layer: str) -> str:
        """Return the SQL namespace of ``layer``, creating it if needed."""
        name = f"{self._namespace_prefix}{layer}"
        if layer not in self._ensured_layers:
            ensure_namespace(name, self._layers[layer])
            self._ensured_layers.add(layer)
        return name

    def table(self, layer: str, name: str, layout: Layout) -> Table:
        return Table(
            f"{self.namespace(layer)}.{name}", self._layers[layer] / name, layout
        )

    def by_post(self, *keys: str, salted: bool = False) -> Layout:
        """Return the layout for tables whose first key is a post id. A post maps to the same block in all of them."""
        return Layout(keys, self.ids_per_block["posts"], salted=salted)

    def silver_table(self, dataset: str) -> Table:
        vote_layout = Layout(
            ("id",), self.ids_per_block["votes"], month_of="creation_ts"
        )
        return self.table(
            "silver",
            dataset,
            {"posts": self.by_post("Id"), "votes": vote_layout}[dataset],
        )

    @property
    def silver_posts(self) -> Table:
        return self.silver_table("posts")

    @property
    def silver_votes(self) -> Table:
        return self.silver_table("votes")

    @property
    def vote_stats(self) -> Table:
        return self.table(
            "gold", "vote_stats_per_post", self.by_post("post_id", "year", "month")
        )

    def stored_tables(self) -> list[Table]:
        """Return the main tables that exist in storage."""
        return [
            table
            for table in (self.silver_posts, self.silver_votes, self.vote_stats)
            if table.exists()
        ]

    def register_tables(self) -> None:
        """Register the existing main tables in a session whose catalog does not contain them yet."""
        for table in self.stored_tables():
            table.register(table.require_snapshot())
