"""An exact similarity join on word shingles, implemented as a blocked sparse matrix product."""

from ringup.llm.jaccard.join import drop_near_copies, jaccard_join, near_copy_groups
from ringup.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_copies", "jaccard_join", "near_copy_groups"]
