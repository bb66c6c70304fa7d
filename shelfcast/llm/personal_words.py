"""Word lists for PII detection features, in English, French, German and Spanish.

Each list is a ``|``-separated string, used both as a regex alternation and for sampling.
"""


def _to_alternation(words: str) -> str:
    return "|".join(word.replace("_", " ") for word in words.split())


# Honorifics that precede a name.
TITLES = _to_alternation(
    "Dr Mr Mrs Ms Mx Miss Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
)

# Common given names.
GIVEN_NAMES = _to_alternation("""
    Aaron Adam Ahmed Aisha Alejandro Alex Alexander Ali Alice Amanda Amir Amy Ana Andrea Andreas
    Andrew Angela Anna Anne Anthony Antonio Ashley Barbara Ben Benjamin Brian Camille Carlos Carmen
    Carol Catherine Charles Charlotte Chloe Chris Christian Christine Christopher Claire Claudia
    Daniel David Deborah Diego Dmitri Edward Elena Elizabeth Emily Emma Eric Fatima Felix Fernando
    Francisco Frank Gabriel Gary George Hannah Hans Harry Hassan Helen Henry Hiroshi Ibrahim Isabel
    Ivan Jack Jacob Jacques James Jan Jane Jason Javier Jean Jeffrey Jennifer Jessica Joan John
    Jonathan Jorge José Joseph Joshua Juan Julia Julie Jürgen Karen Kate Katherine Kenneth Kevin
    Klaus Laura Lauren Linda Lisa Louis Lucas Lucy Luis Manuel Marco Margaret Maria María Marie
    Mario Mark Marta Martin Mary Matthew Megan Mei Melissa Michael Michel Michelle Miguel Mohammed
    Monica Muhammad Nancy Natalia Nathalie Nicholas Nicolas Nicole Noah Olga Oliver Olivia Omar
    Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Priya Rachel Rafael Rahul Raj
    Rebecca Richard Robert Rosa Ruth Ryan Sabine Sam Samantha Samuel Sandra Sara Sarah Scott Sean
    Sergei Sharon Simon Sofia Sophie Stefan Stephanie Stephen Steven Susan Teresa Thomas Timothy Tom
    Ursula Victor Wei William Wolfgang Yuki
""")

# Street types, which follow the street name or, in French and Spanish, precede it.
STREET_SUFFIXES = _to_alternation("""
    Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Way Court Place Terrace Close Crescent
    Square Gardens Parkway
""")
STREET_PREFIXES = _to_alternation(
    "rue Rue avenue Avenue boulevard Boulevard calle Calle avenida Avenida"
)

# Words that mark a capitalised phrase as the name of a place, organisation, event or document.
NON_PERSONAL_WORDS = STREET_SUFFIXES + "|" + _to_alternation("""
    Academy Act Agency Agreement Airport Association Award Bank Bay Beach Board Bridge Building Care
    Center Centre Church City Club College Committee Company Corporation Council County Cup Customer
    Day Department Desk Edition Falls Festival Foundation Group Guide Hall Hospital Hotel House Inc
    Institute Island Lake Library Ltd Management Manager Member Memorial Museum Network Office Park
    Policy Portal Prize Program Relations Report Resources River School Service Services Settings
    Stadium Station Store Support System Systems Team Theatre Tower University Valley
""")

MONTHS = _to_alternation("""
    January February March April May June July August September October November December
    Jan Feb Mar Apr Jun Jul Aug Sep Oct Nov Dec
    janvier février mars avril mai juin juillet août septembre octobre novembre décembre
    Januar Februar März Mai Juni Juli Oktober Dezember
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""")

# Context keywords for each kind of personal data.
CUES = {
    "spelled_email": _to_alternation(
        "email e-mail mail write contact reach send courriel correo"
    ),
    "ipv6": _to_alternation("ip ipv6 client host login"),
    "card_number": _to_alternation(
        "card visa mastercard amex charge charged carte kreditkarte tarjeta"
    ),
    "local_phone": _to_alternation("""
        phone phones telephone tel call called calling ring dial text sms whatsapp reach reached
        contact mobile cell landline fax my_number his_number her_number their_number
        téléphone tél appelez joindre telefon handy erreichen anrufen teléfono móvil llama llámame
    """),
    "national_id": _to_alternation("""
        ssn social_security taxpayer tax_id passport licence license insurance identity
        passeport ausweis pasaporte dni
    """),
    "iban": _to_alternation("iban account compte konto cuenta"),
    "bank_account": _to_alternation(
        "account acct checking savings compte konto kontonummer cuenta"
    ),
    "birth_date": _to_alternation("""
        born birth birthday birthdate dob né née naissance geboren geburtsdatum nacido nacida nació
        nacimiento
    """),
    "street_address": _to_alternation("""
        address live lives lived moved home ship deliver adresse habite wohnt dirección vive
    """),
    "name": _to_alternation("""
        name named signed regards sincerely dear hi hello thanks attn contact patient customer
        cardholder applicant colleague friend wife husband son daughter mother father sister brother
        i_am i'm nom appelle heiße nombre llamo
    """),
}

# Keywords that precede a non-personal number, date or name, and units that follow a quantity.
NON_PERSONAL_CUES = _to_alternation("""
    order invoice isbn issn doi sku serial version build tracking ticket reference ref part model
    total released published updated chapter product item batch lot code error patent population
    pages score revenue price commande facture bestellung rechnung pedido factura
""")
UNITS = _to_alternation(
    "% € eur usd euros dollars km kg ms bytes units items people views copies tonnes"
)
