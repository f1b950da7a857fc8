-- Every catalog book as compact JSON with bookId, bookName and bookAuthor.
SELECT book_id, json_object('bookId', book_id, 'bookName', book_name, 'bookAuthor', book_author)::VARCHAR AS value
FROM book_catalog
