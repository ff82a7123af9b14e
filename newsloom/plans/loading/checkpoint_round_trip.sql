SELECT * FROM article_records
