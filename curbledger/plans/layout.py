"""Storage layout for a deployment."""

from dataclasses import dataclass

from curbledger.sinks.folders import Zone, require_disjoint_folders
from curbledger.sinks.main_table import MainTable
from curbledger.storage import Workspace


@dataclass(frozen=True)
class Layout:
    """The zones and tables used by the load pipeline."""

    raw: Zone
    quarantine: Zone
    stage: Zone
    stage_table: str
    main: MainTable

    def __post_init__(self) -> None:
        zones = (self.raw, self.quarantine, self.stage)
        require_disjoint_folders(
            self.main.spark, self.main.location, *(zone.folder for zone in zones)
        )

    @classmethod
    def within(cls, workspace: Workspace) -> "Layout":
        """Build the default layout under the workspace's root folder."""
        spark = workspace.spark
        return cls(
            raw=Zone(spark, workspace.folder("raw")),
            quarantine=Zone(spark, workspace.folder("quarantine")),
            stage=Zone(spark, workspace.folder("stage")),
            stage_table=f"{workspace.namespace}_stage.requests",
            main=MainTable.within(workspace),
        )

    def unused_loads(self) -> list[str]:
        """List the folders left by superseded or failed loads, which can be expired."""
        sinks = (self.raw, self.quarantine, self.stage, self.main)
        return [load_dir for sink in sinks for load_dir in sink.unused_loads()]
