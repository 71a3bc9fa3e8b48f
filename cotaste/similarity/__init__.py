"""Item-item and user-user similarity measures beyond raw co-occurrence counts."""
