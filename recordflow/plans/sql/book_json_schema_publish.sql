-- Books as framed JSON under schema id 200.
SELECT book_id,
       unhex('00000000C8') || encode(json_object('bookId', book_id, 'bookName', book_name, 'bookAuthor', book_author)::VARCHAR) AS value
FROM book_catalog
