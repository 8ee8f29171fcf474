-- uses: contacts
SELECT * FROM contacts
