"""Select small files for compaction, keeping both file count and write amplification low."""

from collections.abc import Hashable, Mapping

SMALL_FILE_BYTES = 32 * 1024**2
TARGET_FILE_BYTES = 256 * 1024**2

# A file above this size is rewritten only if compaction grows it by at least this ratio.
_TINY_FILE_BYTES = 1024**2
_MIN_GROWTH_RATIO = 0.25


def select_files_to_compact(file_sizes: Mapping[Hashable, int]) -> list:
    """Return files to compact, skipping the few much larger than all smaller files combined."""
    files = sorted(file_sizes, key=file_sizes.get)
    total_bytes = sum(file_sizes.values())
    while files and (largest_bytes := file_sizes[files[-1]]) > _TINY_FILE_BYTES:
        total_bytes -= largest_bytes
        if total_bytes >= _MIN_GROWTH_RATIO * largest_bytes:
            break
        files.pop()
    return files if len(files) > 1 else []
