-- The catalog's books with their declared fields.
SELECT book_id AS bookId, book_name AS bookName, book_author AS bookAuthor FROM book_catalog
