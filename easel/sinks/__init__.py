"""Writers for snapshots, the image index and import sheets."""
