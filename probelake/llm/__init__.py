"""Jobs that turn crawled documents and chats into training data for language models."""
