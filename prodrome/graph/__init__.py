"""The bipartite graph of eligible patients and the diagnosis codes in their histories, and jobs that run on it."""
