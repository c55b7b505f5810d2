"""Readers and writers of landed data: scraper exports, vendor bars, news-search
responses, speech files, and the stage tables the jobs write."""
