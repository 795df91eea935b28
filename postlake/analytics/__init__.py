"""Reports on the stored posts: keyword search and volume, accounts, content, history and estimates.

The lake stores one row per observation, i.e. each time a post is collected. Unless a report analyses
the observations themselves, it deduplicates posts and uses the values of the latest observation.
"""
