"""Size limits that control how the text operators partition their work.

They affect results only in which chunks share a packed sequence and where files are split.
"""

from tallygrid.settings import Setting

# Bytes of text that a Python worker converts to arrays at a time.
BLOCK_BYTES = Setting("spark.tallygrid.llm.blockBytes", 4 * 2**20)

# Bytes of text per task for sequence packing and for writing a token file, respectively.
# Larger tasks can reuse more of the words they have already encoded.
PACKING_TASK_BYTES = Setting("spark.tallygrid.llm.packingTaskBytes", 48 * 2**20)
TOKEN_FILE_BYTES = Setting("spark.tallygrid.llm.tokenFileBytes", 192 * 2**20)

# Segments that share an anchor are split further if their total size exceeds this many bytes.
ANCHOR_BYTES = Setting("spark.tallygrid.llm.anchorBytes", 2**20)

# A single shuffle splits a packed table into at most 2**FAN_OUT_BITS partitions.
FAN_OUT_BITS = Setting("spark.tallygrid.llm.fanOutBits", 10)

# A bucket with more fingerprints than this is split into slices for comparison.
TILE_FINGERPRINTS = Setting("spark.tallygrid.llm.tileFingerprints", 2_048)
