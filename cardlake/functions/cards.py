"""SQL expressions over a single card document.

Documents come in four shapes, identified by which fields are null and never by ``layout``:
plain cards, cards whose faces share the root image, cards with one image per face, and
reversible cards, which also store their type line on the faces.
"""

CARD_SHAPE = """
    CASE WHEN card_faces IS NULL THEN 'plain'
         WHEN image_uris IS NOT NULL THEN 'shared_image'
         WHEN type_line IS NOT NULL THEN 'own_images'
         ELSE 'reversible' END
"""

# For cards with faces, the image is stored on each face, even if all faces share the same one.
CARD_IMAGE = "IF(card_faces IS NULL, image_uris.normal, NULL)"

# Splitting on each single space preserves empty tokens, so the type line can be reconstructed.
TYPE_WORDS = """
    coalesce(
        split(type_line, ' '),
        flatten(transform(array_compact(card_faces.type_line), line -> split(line, ' '))))
"""

_ALL_FACES = """
    transform(card_faces, face -> struct(
        face.object AS object,
        face.name AS name,
        face.mana_cost AS mana_cost,
        face.oracle_text AS oracle_text,
        face.cmc AS cmc,
        face.flavor_text AS flavor_text,
        face.loyalty AS loyalty,
        coalesce(oracle_id, face.oracle_id) AS oracle_id,
        face.power AS power,
        face.toughness AS toughness,
        IF(image_uris IS NULL, face.image_uris.normal, image_uris.normal) AS image))
"""

# Deduplicate only faces with their own images. Identical faces sharing the root image are halves of the card.
FACES = f"IF(image_uris IS NULL, array_distinct({_ALL_FACES}), {_ALL_FACES})"

PRICE_USD = r"""
    IF(prices.usd RLIKE r'\A[0-9]{1,9}(\.[0-9]{1,2})?\z', try_cast(prices.usd AS decimal(11, 2)), NULL)
"""
