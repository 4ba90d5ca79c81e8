"""ML jobs on the stored forms: prediction, record linkage, clustering and outlier detection."""
