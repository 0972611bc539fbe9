"""The queries, as lazy DataFrame -> DataFrame functions over the wiki tables."""
