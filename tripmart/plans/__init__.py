"""The trip models (staging, fact table, summaries) and the jobs that build them."""
